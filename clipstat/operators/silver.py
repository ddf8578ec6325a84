"""Bronze video items -> typed, deduplicated silver rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstat.functions.counts import coerce_count
from clipstat.functions.paths import is_dated, is_json_name, year_from_path
from clipstat.functions.tags import join_tags
from clipstat.functions.timestamps import parse_published_at
from clipstat.operators.ranking import keep_first

# The nine known item fields and the names silver gives them.
FIELD_RENAMES = {
    "id": "video_id",
    "snippet.title": "title",
    "snippet.publishedAt": "published_at",
    "snippet.channelId": "channel_id",
    "snippet.channelTitle": "channel_name",
    "snippet.description": "description",
    "statistics.viewCount": "view_count",
    "statistics.likeCount": "like_count",
    "statistics.commentCount": "comment_count",
}

COUNT_FIELDS = (("view_count", "viewCount"), ("like_count", "likeCount"), ("comment_count", "commentCount"))
WIDE_COLUMNS = ["published_at", "channel_id", "description"]


def normalize_column_name(name: str) -> str:
    """Trimmed, lower-cased, with '_' for dots and spaces (camelCase is not split)."""
    return name.strip().lower().replace(".", "_").replace(" ", "_")


def flatten_video_items(items: DataFrame, carry: Sequence[str] = ("source_file", "pos")) -> DataFrame:
    """Nested item fields as dotted-path columns, renamed and normalised; values untouched.

    Walks the declared schema, so nested structs of any depth flatten into one
    projection; lists stay lists and a null struct gives nulls. Raises if two
    names collide after normalisation.
    """
    cols, names = [F.col(c) for c in carry], list(carry)

    def walk(prefix: str, dtype) -> None:
        for field in dtype.fields:
            path = f"{prefix}.{field.name}" if prefix else field.name
            if hasattr(field.dataType, "fields"):
                walk(path, field.dataType)
            else:
                cols.append(F.col(path))
                names.append(FIELD_RENAMES.get(path, normalize_column_name(path)))

    for field in items.schema.fields:
        if field.name in carry:
            continue
        if hasattr(field.dataType, "fields"):
            walk(field.name, field.dataType)
        else:
            cols.append(F.col(field.name))
            names.append(FIELD_RENAMES.get(field.name, normalize_column_name(field.name)))
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalisation: {names}")
    return items.select(*[c.alias(n) for c, n in zip(cols, names)])


def with_path_year(items: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Adds ``year`` from the file path (first 'year=' with four digits)."""
    return items.withColumn("year", year_from_path(F.col(path_col)))


def usable_items(items: DataFrame, path_col: str = "source_file",
                 years: Iterable[int] | None = None) -> DataFrame:
    """Items of files named ``*.json`` whose path carries a non-zero year.

    With ``years`` only those path years are kept; the filter is on the path
    expression, so it runs in the scan stage before any shuffle.
    """
    df = with_path_year(items, path_col).where(is_json_name(F.col(path_col)) & is_dated(F.col("year")))
    if years is not None:
        df = df.where(F.col("year").isin([int(y) for y in years]))
    return df


def to_silver(items: DataFrame, keys: Sequence[str] = ("year", "video_id"),
              order: Sequence[str] = ("source_file", "pos"), wide: bool = False,
              keep: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """Typed silver rows, one per key; the smallest ``order`` tuple wins.

    ``items`` has ``year``, the ``order`` columns, ``id``, ``snippet`` and
    ``statistics``. Counts are coerced after the dedup (fewer rows to touch);
    only the fields silver keeps are carried through the shuffle, so long
    descriptions cross it only when ``wide`` asks for them. ``keep`` lists
    order columns to return as well. ``columns`` limits the silver columns
    built (year and video_id are always there): the winner depends only on
    the key order, so a report that needs the counts alone does not carry
    titles and tags through the shuffle. With 'tags' among them (beside
    'snippet_tags') the tags are returned as a list too.
    """
    fields = {
        "title": [F.col("snippet.title").alias("title")],
        "channel_name": [F.col("snippet.channelTitle").alias("channel_name")],
        **{dst: [F.col(f"statistics.{src}").alias(f"{dst}_text")] for dst, src in COUNT_FIELDS},
        "snippet_tags": [F.col("snippet.tags").alias("tags")],
    }
    finals = {
        "title": F.col("title"),
        "channel_name": F.col("channel_name"),
        **{dst: coerce_count(F.col(f"{dst}_text")).alias(dst) for dst, _ in COUNT_FIELDS},
        "snippet_tags": join_tags(F.col("tags")).alias("snippet_tags"),
    }
    if wide:
        fields.update({"published_at": [F.col("snippet.publishedAt").alias("published_text")],
                       "channel_id": [F.col("snippet.channelId").alias("channel_id")],
                       "description": [F.col("snippet.description").alias("description")]})
        finals.update({"published_at": parse_published_at(F.col("published_text")).alias("published_at"),
                       "channel_id": F.col("channel_id"), "description": F.col("description")})
    wanted = [c for c in fields if columns is None or c in columns]
    raw = [F.col("id").alias("video_id")] + [c for name in wanted for c in fields[name]]
    carried = list(dict.fromkeys(c for c in (*keys, *order) if c not in ("year", "video_id")))
    projected = items.select("year", *carried, *raw)
    payload = [c for c in projected.columns if c not in keys and c not in order]
    winners = keep_first(projected, keys, order, payload)
    out = [F.col(c) for c in keep] + [F.col("year").cast("int").alias("year"), F.col("video_id")]
    tags = ["tags"] if columns is not None and "tags" in columns else []
    return winners.select(*out, *[finals[name] for name in wanted], *tags)


def silver_from_lines(bronze_items: DataFrame, years: Iterable[int] | None = None, wide: bool = False,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """Silver rows from JSON Lines item rows (source_file, pos, id, snippet, statistics)."""
    return to_silver(usable_items(bronze_items, "source_file", years), wide=wide, columns=columns)


def dedup_keep_first_per_file(bronze_items: DataFrame) -> DataFrame:
    """Silver rows deduplicated within each file only; the same id in two files stays twice."""
    return to_silver(usable_items(bronze_items), keys=("source_file", "video_id"), order=("pos",),
                     keep=("source_file",))


def array_items(array_rows: DataFrame) -> DataFrame:
    """Exploded array-file items renamed to the lines layout (source_file = path)."""
    return array_rows.withColumnRenamed("path", "source_file")

