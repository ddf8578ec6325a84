"""Report plans beyond the five gold tables: channels, tags, concentration, quality, catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.operators import analytics as A
from clipstat.operators import catalog as CT
from clipstat.operators import gold as G
from clipstat.operators import history as HS
from clipstat.operators.silver import usable_items
from clipstat.plans.bronze_plans import extract_video_ids, explode_search_pages, filter_catalog, \
    top_candidates_per_year
from clipstat.plans.gold_plans import classified, video_engagement
from clipstat.plans.silver_plans import bronze_items, coerce_sql, silver_lines
from clipstat.sources.tables import read_table


def channel_year_kpis(spark: SparkSession, folder: str) -> DataFrame:
    columns = ("channel_name", "view_count", "like_count", "comment_count")
    return A.channel_year_kpis(video_engagement(spark, folder, columns=columns))


def top_channels_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_channels_by_year(channel_year_kpis(spark, folder))


def video_year_history(spark: SparkSession, folder: str) -> DataFrame:
    return A.video_year_history(silver_lines(spark, folder, columns=("view_count",)))


def _winning_items(spark: SparkSession, folder: str) -> DataFrame:
    return A.winning_items(usable_items(bronze_items(spark, folder)))


def tag_counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.tag_counts_by_year(A.silver_tags(_winning_items(spark, folder)))


def top_tags_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    silver = silver_lines(spark, folder, columns=("title", "snippet_tags", "tags"))
    return A.top_tags_by_genre(A.silver_tags(G.with_genre(silver), "genre"))


def frequent_tags_approx(spark: SparkSession, folder: str) -> DataFrame:
    return A.frequent_tags(_winning_items(spark, folder))


def view_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return A.view_concentration(silver_lines(spark, folder, columns=("view_count",)))


def view_quantiles_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.view_quantiles_by_year(silver_lines(spark, folder, columns=("view_count",)))


def kpi_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each year's totals were restated as its files landed."""
    return HS.kpi_restatements(bronze_items(spark, folder))


def silver_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """What changed in silver from day to day as bronze files were written, overwritten and deleted."""
    return HS.silver_changes(read_table(spark, folder, "bronze_file_versions"))


def search_chart_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's ranking of the searched videos, with their earlier places."""
    return HS.search_chart_history(read_table(spark, folder, "search_pages"))


def channel_directory(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each channel, whatever its name was at the time."""
    return CT.channel_directory(bronze_items(spark, folder), read_table(spark, folder, "video_catalog"))


def genre_correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What corrected genre rules would change."""
    return G.genre_correction_impact(silver_lines(spark, folder, columns=("title", "snippet_tags", "view_count")))


def video_growth_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each video's views over its landings."""
    return A.video_growth_history(usable_items(bronze_items(spark, folder)))


def genre_gap_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that carry the views of videos without a genre."""
    return A.genre_gap_words(classified(spark, folder))


def count_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return A.count_quality_report(usable_items(bronze_items(spark, folder)))


def catalog_year_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.catalog_year_profile(read_table(spark, folder, "video_catalog"))


def catalog_search_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return A.catalog_search_overlap(top_candidates_per_year(spark, folder), extract_video_ids(spark, folder))


def coverage_by_language(spark: SparkSession, folder: str) -> DataFrame:
    return A.coverage_by_language(classified(spark, folder), read_table(spark, folder, "video_catalog"))


def distinct_channels_by_year_approx(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_distinct_by_year(filter_catalog(spark, folder), "channel_id", "videos", "channels")


def distinct_search_videos_approx(spark: SparkSession, folder: str) -> DataFrame:
    hits = explode_search_pages(spark, folder).where(F.col("video_id").isNotNull())
    return A.approx_distinct_by_year(hits, "video_id", "hits", "videos")


def bronze_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return A.bronze_file_inventory(bronze_items(spark, folder))



# DuckDB SQL over the ``eng`` relation of gold_plans.engaged_sql: per (year, channel_name).
CHANNEL_YEAR_KPIS_SQL = """SELECT year, channel_name, count(video_id) AS videos,
  sum(view_count)::BIGINT AS total_views, sum(like_count)::BIGINT AS total_likes,
  sum(comment_count)::BIGINT AS total_comments, avg(engagement_rate) AS avg_engagement
FROM eng GROUP BY year, channel_name"""

TOP_CHANNELS_SQL = """SELECT year, rank, channel_name, videos, total_views FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY total_views DESC, channel_name) AS INTEGER) AS rank
  FROM (""" + CHANNEL_YEAR_KPIS_SQL + """) WHERE channel_name IS NOT NULL) WHERE rank <= 10"""

# DuckDB SQL over ``silver``: videos present in two or more years.
VIDEO_YEAR_HISTORY_SQL = """SELECT video_id, list_sort(list_distinct(list(year))) AS years,
  min(year) AS first_year, max(view_count) AS max_views
FROM silver WHERE video_id IS NOT NULL GROUP BY video_id HAVING count(DISTINCT year) >= 2"""

# DuckDB SQL over the bronze_items view: catalog of raw count quality per year and field.
CATALOG_YEAR_PROFILE_SQL = """SELECT CAST(year(published_at AT TIME ZONE 'UTC') AS INTEGER) AS pub_year, kind,
  category_id, count(*) AS rows, count(*) FILTER (WHERE view_count IS NULL) AS null_views,
  COALESCE(sum(view_count), 0)::BIGINT AS total_views
FROM video_catalog GROUP BY ALL"""

BRONZE_FILE_INVENTORY_SQL = r"""SELECT source_file,
  TRY_CAST(NULLIF(regexp_extract(source_file, 'year=([0-9]{4})', 1), '') AS INTEGER) AS year,
  min(landed_at) AS landed_at, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
  count(*) - count(DISTINCT pos) AS repeated_rows, count(*) FILTER (WHERE id IS NULL) AS null_ids
FROM bronze_items GROUP BY source_file"""

# DuckDB common table expressions over ``bronze_items``: ``tags`` holds each
# tag once per silver-winning row (year, video_id).
SILVER_TAGS_CTES = r"""usable_t AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(source_file, 'year=([0-9]{4})', 1), '') AS INTEGER) AS year
  FROM bronze_items WHERE suffix(source_file, '.json')
), win_t AS (
  SELECT year, id AS video_id, snippet.tags AS tags FROM (
    SELECT *, row_number() OVER (PARTITION BY year, id ORDER BY source_file, pos) AS rn
    FROM usable_t WHERE year IS NOT NULL AND year <> 0) WHERE rn = 1
), tags AS (
  SELECT DISTINCT year, video_id, tag FROM (SELECT year, video_id, unnest(tags) AS tag FROM win_t)
  WHERE tag IS NOT NULL AND tag <> ''
)"""

TAG_COUNTS_BY_YEAR_SQL = "WITH " + SILVER_TAGS_CTES + "\nSELECT year, tag, count(*) AS videos FROM tags GROUP BY year, tag"

# DuckDB SQL appended to gold_plans.engaged_sql: the ten most frequent tags per (year, genre).
TOP_TAGS_BY_GENRE_SQL = ", " + SILVER_TAGS_CTES + """
SELECT year, genre, rank, tag, videos FROM (
  SELECT year, genre, tag, videos,
    CAST(row_number() OVER (PARTITION BY year, genre ORDER BY videos DESC, tag) AS INTEGER) AS rank
  FROM (SELECT t.year, g.genre, t.tag, count(*) AS videos FROM tags t
        JOIN genred g ON g.year = t.year AND g.video_id IS NOT DISTINCT FROM t.video_id
        GROUP BY t.year, g.genre, t.tag)) WHERE rank <= 10"""

# DuckDB SQL over ``genred`` and ``video_catalog``: coverage per (year, catalog language).
COVERAGE_BY_LANGUAGE_SQL = """SELECT g.year, c.default_language AS language, count(g.video_id) AS videos,
  sum(g.view_count)::BIGINT AS total_views,
  sum(CASE WHEN g.genre = 'other' THEN g.view_count ELSE 0 END)::BIGINT AS other_views,
  1 - sum(CASE WHEN g.genre = 'other' THEN g.view_count ELSE 0 END)::DOUBLE / NULLIF(sum(g.view_count), 0)
    AS classified_views_share
FROM genred g LEFT JOIN video_catalog c ON c.video_id = g.video_id
GROUP BY g.year, c.default_language"""

# DuckDB SQL over ``silver``: the view share of each year's top one percent.
VIEW_CONCENTRATION_SQL = """SELECT year, count(*) AS videos, CAST(ceil(count(*) / 100) AS BIGINT) AS top_n,
  CAST(sum(view_count) FILTER (WHERE rn <= ceil(n / 100)) AS BIGINT) AS head_views,
  sum(view_count)::BIGINT AS total_views,
  CASE WHEN sum(view_count) <> 0 THEN (sum(view_count) FILTER (WHERE rn <= ceil(n / 100)))::DOUBLE
    / sum(view_count)::DOUBLE END AS head_share
FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY view_count DESC, video_id ASC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY year) AS n FROM silver)
GROUP BY year"""

# DuckDB SQL over ``usable`` bronze rows: raw count quality per year and field.
def count_quality_sql() -> str:
    from clipstat.plans.silver_plans import NUMBER_SQL_PATTERN
    parts = []
    for dst, src in (("view_count", "viewCount"), ("like_count", "likeCount"), ("comment_count", "commentCount")):
        t = f"statistics.{src}"
        num = f"regexp_full_match({t}, '{NUMBER_SQL_PATTERN}')"
        parts.append(f"""SELECT year, '{dst}' AS field, count(*) AS rows,
  count(*) FILTER (WHERE {t} IS NULL) AS missing,
  count(*) FILTER (WHERE {t} IS NOT NULL AND NOT {num}) AS invalid,
  count(*) FILTER (WHERE {num} AND regexp_matches({t}, '\\.[0-9]*[1-9]')) AS fractional,
  count(*) FILTER (WHERE {num} AND TRY_CAST({t} AS DOUBLE) < 0) AS negative
FROM usable GROUP BY year""")
    head = r"""WITH usable AS (SELECT * FROM (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(source_file, 'year=([0-9]{4})', 1), '') AS INTEGER) AS year
  FROM bronze_items WHERE suffix(source_file, '.json')) WHERE year IS NOT NULL AND year <> 0)
"""
    return head + "\nUNION ALL\n".join(parts)


# DuckDB SQL: each video's landings in time order, with the gain since the one before.
VIDEO_GROWTH_HISTORY_SQL = r"""WITH usable AS (
  SELECT id AS video_id, landed_at AS observed_at, source_file, pos, {v} AS view_count
  FROM (SELECT *, statistics.viewCount AS v FROM bronze_items)
  WHERE id IS NOT NULL AND suffix(source_file, '.json')
    AND TRY_CAST(NULLIF(regexp_extract(source_file, 'year=([0-9]{4})', 1), '') AS INTEGER) <> 0
), seen AS (
  SELECT * FROM usable
  QUALIFY row_number() OVER (PARTITION BY video_id, observed_at ORDER BY source_file, pos) = 1
), paired AS (
  SELECT video_id, observed_at, view_count, lag(observed_at) OVER w AS previous_at, lag(view_count) OVER w AS previous_views
  FROM seen WINDOW w AS (PARTITION BY video_id ORDER BY observed_at)
), gained AS (
  SELECT *, TRY_CAST(view_count::HUGEINT - previous_views::HUGEINT AS BIGINT) AS view_gain FROM paired
)
SELECT *, view_gain / ((epoch_us(observed_at) - epoch_us(previous_at)) / 86400000000.0::DOUBLE) AS gain_per_day
FROM gained""".replace("{v}", coerce_sql("v"))

# DuckDB SQL appended to the genre rules: words of the rows without a genre.
GENRE_GAP_WORDS_SQL = r"""SELECT word, count(*) FILTER (WHERE genre = 'other') AS other_videos,
  sum(view_count) FILTER (WHERE genre = 'other')::BIGINT AS other_views,
  count(*) FILTER (WHERE genre <> 'other') AS classified_videos
FROM (SELECT genre, view_count, unnest(list_distinct(regexp_extract_all(
        lower(COALESCE(title, '') || ' ' || snippet_tags), '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM genred)
GROUP BY word HAVING other_videos > 0"""
