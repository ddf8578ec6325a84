"""Bronze readers: JSON Lines item rows, JSON array files and landed API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstat import schemas as S
from clipstat.functions.tags import normalize_tags

BOM = "\ufeff"

#: A count written as a bare JSON number: the name and colon, then the number.
BARE_COUNT = (r'("(?:view|like|favorite|comment)Count"\s*:\s*)'
              r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])")

#: What Spark's JSON readers accept by default, but JSON doesn't allow.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_bronze_lines(spark: SparkSession, root: str, years=None) -> DataFrame:
    """JSON Lines bronze files below ``root`` as item rows with their file path.

    Every ``*.json`` file at any depth is read; missing or corrupt files are
    skipped, and so are lines that are not one JSON object (see
    ``malformed_lines``). Lines without ``pos`` are numbered in file
    order, not always without gaps. ``source_file`` comes from the file
    metadata, so the path year can be derived exactly as for landed rows.
    Recursive listing turns off partition discovery, so with ``years`` only
    the ``year=YYYY`` folders of those years are listed and read.
    """
    pos = F.get_json_object("line", "$.pos").try_cast("long")
    return (_all_lines(spark, root, years).where("problem IS NULL")
            .select("source_file", F.coalesce(pos, F.col("place")).alias("pos"), "landed_at", parse_item(F.col("line")).alias("item"))
            .select("source_file", "pos", "landed_at", "item.id", "item.snippet", "item.statistics"))


def malformed_lines(spark: SparkSession, root: str, years=None) -> DataFrame:
    """(source_file, pos, line): the lines of bronze JSON Lines files that are not one JSON object, for quarantine."""
    return _all_lines(spark, root, years).where("problem IS NOT NULL").select("source_file", F.col("place").alias("pos"), "line")


def line_problem(line: Column) -> Column:
    """Null for one JSON object, 'not_object' for another JSON value and 'invalid_json' for any other text."""
    return (F.when(~is_json(line), F.lit("invalid_json"))
            .when(~line.rlike(r"^[ \t\r\n]*\{"), F.lit("not_object")))


def _all_lines(spark: SparkSession, root: str, years=None) -> DataFrame:
    """(source_file, place, landed_at, line, problem): all lines that aren't blank; ``place`` rises line by line."""
    paths = [root] if years is None else [f"{root.rstrip('/')}/year={int(y):04d}" for y in years]
    df = (spark.read.option("lineSep", "\n")
          .option("recursiveFileLookup", "true")
          .option("pathGlobFilter", "*.json")
          .option("ignoreMissingFiles", "true")
          .option("ignoreCorruptFiles", "true")
          .text(paths))
    # Parts of a file are told apart by where they start, in MiB; within a part, row ids rise line by line.
    start = F.shiftright(F.col("_metadata.file_block_start"), 20)
    place = F.call_function("shiftleft", start, F.lit(33)) + F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    lines = df.select(F.col("_metadata.file_path").alias("source_file"), place.alias("place"),
                      F.col("_metadata.file_modification_time").alias("landed_at"), strip_bom(F.col("value")).alias("line"))
    return lines.where(F.col("line").rlike(r"[^ \t\r\n]")).withColumn("problem", line_problem(F.col("line")))


def strip_bom(text: Column) -> Column:
    """The text without one leading byte-order mark."""
    return F.regexp_replace(text, "^" + BOM, "")


def is_json(text: Column) -> Column:
    """Whether the text is one whole JSON value, and nothing else.

    Spark's JSON functions ignore what follows the first value. As a list's
    only element, and as the first of two, a single value gives lists of these
    lengths; text that closes the list itself gives the same length twice.
    """
    first = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", STRICT)
    only = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    return F.coalesce((F.size(first) == 2) & (only == 1), F.lit(False))


def parse_items_with_tags(text: Column, items_schema: T.DataType, raw_schema: T.DataType,
                     field: str | None = None) -> Column:
    """Parsed items whose ``snippet.tags`` also accepts a scalar JSON string.

    The text is parsed with an ARRAY<STRING> tags field and, separately, with
    tags as raw STRING; a scalar string (which does not fit the array) becomes
    a one-element list. Both parses are native JSON readers; the second one
    materialises only the tags. Counts written as JSON numbers are quoted
    first, so that they keep their digits (12.70, 1e3). With ``field`` the item list is that field of
    a parsed object instead of the top-level value.
    """
    parsed = F.from_json(F.regexp_replace(text, BARE_COUNT, '$1"$2"'), items_schema)
    raw = F.from_json(text, raw_schema)
    if field:
        parsed, raw = parsed[field], raw[field]
    return F.zip_with(parsed, raw, lambda item, r: F.when(item.isNull(), item).otherwise(
        item.withField("snippet", F.when(item["snippet"].isNull(), item["snippet"]).otherwise(
            item["snippet"].withField("tags", normalize_tags(item["snippet"]["tags"], r["snippet"]["tags"]))))))


def parse_item(text: Column) -> Column:
    """The video item in a text that is one JSON object; null for another value."""
    return parse_items_with_tags(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(S.VIDEO_ITEM),
                                 T.ArrayType(S.VIDEO_ITEM_RAW_TAGS))[0]


def parse_array_content(content: Column) -> Column:
    """ARRAY<video item> from a file's text; a lone object is one item.

    NULL for empty, truncated or otherwise invalid text, text that goes on
    after the JSON value, and for arrays that are not arrays of objects.
    """
    text = strip_bom(content)
    items = parse_items_with_tags(text, T.ArrayType(S.VIDEO_ITEM), T.ArrayType(S.VIDEO_ITEM_RAW_TAGS))
    whole = F.filter(F.array(items), lambda found: F.forall(found, lambda item: item.isNotNull()))
    return F.when(is_json(text), F.get(whole, F.lit(0)))


def explode_array_files(files: DataFrame) -> DataFrame:
    """One row per item of each array-layout file: (path, pos, id, snippet, statistics).

    Item order is kept as ``pos``; files that do not parse give no rows.
    """
    return (files.select("path", F.posexplode(parse_array_content(F.col("content"))).alias("pos", "item"))
            .select("path", F.col("pos").cast("long").alias("pos"),
                    F.col("item.id").alias("id"), F.col("item.snippet").alias("snippet"),
                    F.col("item.statistics").alias("statistics")))


def split_line_files(files: DataFrame) -> DataFrame:
    """(path, pos, line, problem): the lines of whole JSON Lines files, except blank ones.

    ``pos`` counts every line from 0, blank ones too. Lines end at a line
    feed, with or without a carriage return before it; other separators, such
    as U+2028, are part of a line. ``problem`` is null for one JSON object,
    'not_object' for another JSON value and 'invalid_json' for any other text.
    """
    lines = files.select("path", F.posexplode(F.split(strip_bom(F.col("content")), "\r?\n", -1)).alias("pos", "line"))
    return (lines.where(F.col("line").rlike(r"[^ \t\r\n]"))
            .select("path", F.col("pos").cast("long").alias("pos"), "line", line_problem(F.col("line")).alias("problem")))


def explode_line_files(files: DataFrame) -> DataFrame:
    """One row per video item of whole JSON Lines files: (source_file, pos, id, snippet, statistics).

    Lines that are not one JSON object give no row; see ``split_line_files``.
    """
    return (split_line_files(files).where("problem IS NULL")
            .select(F.col("path").alias("source_file"), "pos", parse_item(F.col("line")).alias("item"))
            .select("source_file", "pos", "item.id", "item.snippet", "item.statistics"))


def read_bronze_array_files(spark: SparkSession, root: str) -> DataFrame:
    """Array-layout bronze files below ``root`` as (path, modified_at, length, content).

    Each file is read whole, so one file is one task's unit of work; the
    lines layout is the one to use for large volumes.
    """
    df = (spark.read.option("wholetext", "true")
          .option("recursiveFileLookup", "true")
          .option("ignoreMissingFiles", "true")
          .text(root))
    return df.select(F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_modification_time").alias("modified_at"),
                     F.col("_metadata.file_size").alias("length"),
                     F.col("value").alias("content"))
