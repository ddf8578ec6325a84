"""Silver-layer plans over the landed bronze tables, with DuckDB SQL stating their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.functions.counts import coerce_count
from clipstat.functions.paths import is_dated, year_from_path
from clipstat.functions.tags import join_tags
from clipstat.functions.timestamps import parse_published_at, utc_year
from clipstat.operators import silver as SV
from clipstat.sources.tables import read_table


def bronze_items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bronze_items")


def silver_lines(spark: SparkSession, folder: str, wide: bool = False, columns=None) -> DataFrame:
    """Silver rows built from every bronze JSON Lines row (optionally only some columns)."""
    return SV.silver_from_lines(bronze_items(spark, folder), wide=wide, columns=columns)


def silver_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows that also keep publication time, channel id and description."""
    return silver_lines(spark, folder, wide=True)


def dedup_keep_first_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return SV.dedup_keep_first_per_file(bronze_items(spark, folder))


def flatten_video_items(spark: SparkSession, folder: str) -> DataFrame:
    return SV.flatten_video_items(bronze_items(spark, folder).drop("landed_at"))


def coerce_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each bronze row's three counts as BIGINT (invalid or missing -> 0)."""
    return bronze_items(spark, folder).select(
        "source_file", "pos",
        *[coerce_count(F.col(f"statistics.{src}")).alias(dst) for dst, src in SV.COUNT_FIELDS])


def join_tags_plan(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_items(spark, folder).select("source_file", "pos",
                                              join_tags(F.col("snippet.tags")).alias("snippet_tags"))


def parse_published_at_plan(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_items(spark, folder).select(
        "source_file", "pos", F.col("snippet.publishedAt").alias("published_text"),
        parse_published_at(F.col("snippet.publishedAt")).alias("published_at"))


def year_from_path_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Year and 'dated' flag of every distinct bronze path of both layouts."""
    paths = (bronze_items(spark, folder).select(F.col("source_file").alias("path"))
             .union(read_table(spark, folder, "bronze_files").select("path")).distinct())
    year = year_from_path(F.col("path"))
    return paths.select("path", year.alias("year"), is_dated(year).alias("dated"))


def published_year_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Silver videos whose path year differs from their UTC publication year (or lack one)."""
    wide = silver_wide(spark, folder)
    pub_year = utc_year(F.col("published_at"))
    return (wide.where(F.col("published_at").isNull() | (pub_year != F.col("year")))
            .select("year", "video_id", "published_at", pub_year.alias("published_year")))


# DuckDB SQL for silver rows over the bronze_items view: the path year, the
# count coercion, tag joining and keep-first per (year, video_id).
SILVER_ROWS_SQL = r"""
WITH usable AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(source_file, 'year=([0-9]{4})', 1), '') AS INTEGER) AS year
  FROM bronze_items
  WHERE suffix(source_file, '.json')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, id ORDER BY source_file, pos) AS rn
  FROM usable WHERE year IS NOT NULL AND year <> 0
), win AS (
  SELECT year, id AS video_id, snippet.title AS title, snippet.channelTitle AS channel_name,
         statistics.viewCount AS v, statistics.likeCount AS l, statistics.commentCount AS c,
         snippet.tags AS tags
  FROM ranked WHERE rn = 1
)
SELECT year, video_id, title, channel_name,
  {v} AS view_count, {l} AS like_count, {c} AS comment_count,
  COALESCE(array_to_string(list_filter(tags, lambda x: x IS NOT NULL), ','), 'nan') AS snippet_tags
FROM win
"""

# Count text -> BIGINT in DuckDB: plain decimals truncate their integer part,
# exponent forms go through DOUBLE; anything else or out of range gives 0.
_COERCE_SQL = r"""COALESCE(CASE
  WHEN regexp_full_match({t}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    THEN TRY_CAST(CASE WHEN regexp_extract({t}, '^([+-]?[0-9]*)', 1) IN ('', '+', '-') THEN '0'
                       ELSE regexp_extract({t}, '^([+-]?[0-9]*)', 1) END AS BIGINT)
  WHEN regexp_full_match({t}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)')
    THEN CASE WHEN abs(TRY_CAST({t} AS DOUBLE)) < 9.223372036854776e18
              THEN CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS BIGINT) END
  END, 0)"""


# The decimal-number pattern of the count coercion, for DuckDB's regexp_full_match.
NUMBER_SQL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def coerce_sql(text: str) -> str:
    """The DuckDB count coercion applied to the SQL expression ``text``."""
    return _COERCE_SQL.format(t=text)


def silver_rows_sql() -> str:
    """DuckDB query giving the silver rows of the lines layout."""
    return (SILVER_ROWS_SQL.replace("{v}", coerce_sql("v")).replace("{l}", coerce_sql("l"))
            .replace("{c}", coerce_sql("c")))


def _coerced(field: str) -> str:
    return coerce_sql(f"statistics.{field}")


# DuckDB SQL: each bronze row's three counts coerced to BIGINT.
COERCE_COUNTS_SQL = ("SELECT source_file, pos, " + _coerced("viewCount") + " AS view_count, "
                     + _coerced("likeCount") + " AS like_count, " + _coerced("commentCount")
                     + " AS comment_count FROM bronze_items")

# DuckDB SQL: each bronze row's tag list joined with commas; absent lists give 'nan'.
JOIN_TAGS_SQL = """SELECT source_file, pos,
  COALESCE(array_to_string(list_filter(snippet.tags, lambda x: x IS NOT NULL), ','), 'nan') AS snippet_tags
FROM bronze_items"""

# DuckDB SQL: the year of every distinct bronze path of both layouts.
YEAR_FROM_PATH_SQL = r"""SELECT path, y AS year, (y IS NOT NULL AND y <> 0) AS dated FROM (
  SELECT path, TRY_CAST(NULLIF(regexp_extract(path, 'year=([0-9]{4})', 1), '') AS INTEGER) AS y
  FROM (SELECT source_file AS path FROM bronze_items UNION SELECT path FROM bronze_files))"""


# DuckDB SQL: each bronze row's publication text and the instant it denotes.
PARSE_PUBLISHED_AT_SQL = """SELECT source_file, pos, snippet.publishedAt AS published_text,
  TRY_CAST(trim(snippet.publishedAt) AS TIMESTAMPTZ) AS published_at FROM bronze_items"""

# DuckDB SQL: bronze rows flattened and renamed, values untouched.
FLATTEN_VIDEO_ITEMS_SQL = """SELECT source_file, pos, id AS video_id, snippet.title AS title,
  snippet.publishedAt AS published_at, snippet.channelId AS channel_id, snippet.channelTitle AS channel_name,
  snippet.description AS description, snippet.tags AS snippet_tags, statistics.viewCount AS view_count,
  statistics.likeCount AS like_count, statistics.favoriteCount AS statistics_favoritecount,
  statistics.commentCount AS comment_count FROM bronze_items"""


def dedup_keep_first_per_file_sql() -> str:
    """DuckDB SQL: silver rows kept first per (source_file, video_id)."""
    sql = silver_rows_sql()
    sql = sql.replace("PARTITION BY year, id ORDER BY source_file, pos", "PARTITION BY source_file, id ORDER BY pos")
    sql = sql.replace("  SELECT year, id AS video_id,", "  SELECT source_file, year, id AS video_id,")
    return sql.replace("\nSELECT year, video_id,", "\nSELECT source_file, year, video_id,")


def silver_wide_sql() -> str:
    """DuckDB SQL: silver rows plus publication time, channel id and description."""
    sql = silver_rows_sql()
    sql = sql.replace("         snippet.tags AS tags\n",
                      "         snippet.tags AS tags, snippet.publishedAt AS pt, snippet.channelId AS cid,\n"
                      "         snippet.description AS descr\n")
    return sql.replace("AS snippet_tags\nFROM win",
                       "AS snippet_tags,\n  TRY_CAST(trim(pt) AS TIMESTAMPTZ) AS published_at, cid AS channel_id,"
                       " descr AS description\nFROM win")


def published_year_mismatch_sql() -> str:
    return ("SELECT year, video_id, published_at, CAST(year(published_at AT TIME ZONE 'UTC') AS INTEGER)"
            " AS published_year FROM (" + silver_wide_sql() + ") WHERE published_at IS NULL OR "
            "year(published_at AT TIME ZONE 'UTC') <> year")


# DuckDB SQL: every *.json bronze path of both layouts with layout, size and row count.
DISCOVER_JSON_FILES_SQL = """SELECT path, 'array' AS layout, length AS bytes, CAST(NULL AS BIGINT) AS rows
FROM bronze_files WHERE suffix(path, '.json')
UNION ALL
SELECT source_file, 'lines', CAST(NULL AS BIGINT), count(*) FROM bronze_items
WHERE suffix(source_file, '.json') GROUP BY source_file"""
