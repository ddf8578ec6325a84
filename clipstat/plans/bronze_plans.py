"""Bronze-ingest plans over the landed search and detail responses and the video catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipstat.operators import bronze as B
from clipstat.sources.tables import read_table


def _search(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_pages")


def _detail(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "detail_pages")


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "video_catalog")


def explode_search_pages(spark: SparkSession, folder: str) -> DataFrame:
    return B.explode_search_pages(_search(spark, folder))


def explode_detail_pages(spark: SparkSession, folder: str) -> DataFrame:
    return B.explode_detail_pages(_detail(spark, folder))


def failed_responses(spark: SparkSession, folder: str) -> DataFrame:
    return B.failed_responses(_search(spark, folder), _detail(spark, folder))


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    return B.duplicate_landings(_search(spark, folder), _detail(spark, folder))


def cap_search_hits(spark: SparkSession, folder: str) -> DataFrame:
    return B.cap_search_hits(explode_search_pages(spark, folder))


def extract_video_ids(spark: SparkSession, folder: str) -> DataFrame:
    return B.extract_video_ids(cap_search_hits(spark, folder))


def lookup_video_details(spark: SparkSession, folder: str) -> DataFrame:
    return B.lookup_video_details(extract_video_ids(spark, folder), explode_detail_pages(spark, folder))


def dedup_keep_last_details(spark: SparkSession, folder: str) -> DataFrame:
    return B.dedup_keep_last_details(B.explode_detail_pages(_detail(spark, folder), copies=True))


def missing_detail_ids(spark: SparkSession, folder: str) -> DataFrame:
    return B.missing_detail_ids(extract_video_ids(spark, folder), explode_detail_pages(spark, folder))


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    return B.ingest_audit(_search(spark, folder), _detail(spark, folder))


def search_request_replay(spark: SparkSession, folder: str) -> DataFrame:
    return B.search_request_replay(_search(spark, folder))


def bronze_ingest_pages_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze items of every (run_id, year), before any write."""
    return B.bronze_ingest_pages(_search(spark, folder), _detail(spark, folder))


def bronze_merge_runs_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Current bronze rows per year: the latest run that produced rows for it."""
    search = _search(spark, folder)
    return B.merge_runs(B.bronze_ingest_pages(search, _detail(spark, folder)), B.run_order(search))


def filter_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return B.filter_catalog(_catalog(spark, folder))


def top_candidates_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return B.top_candidates_per_year(filter_catalog(spark, folder))


def bronze_ingest_catalog_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog-route bronze items: top candidates with their latest detail answer."""
    return B.bronze_ingest_catalog(top_candidates_per_year(spark, folder),
                                   B.explode_detail_pages(_detail(spark, folder), copies=True))


# DuckDB SQL: catalog music videos of 2015-2019 with their UTC publication year.
FILTER_CATALOG_SQL = """SELECT CAST(year(published_at AT TIME ZONE 'UTC') AS INTEGER) AS year, video_id,
  published_at, view_count, channel_id
FROM video_catalog
WHERE kind = 'video' AND category_id = '10'
  AND published_at >= TIMESTAMPTZ '2015-01-01 00:00:00+00' AND published_at < TIMESTAMPTZ '2020-01-01 00:00:00+00'"""

# DuckDB SQL: the 200 most-viewed catalog music videos per year.
TOP_CANDIDATES_SQL = """SELECT year, rank, video_id, view_count FROM (
  SELECT year, video_id, view_count,
    CAST(row_number() OVER (PARTITION BY year ORDER BY view_count DESC NULLS LAST, video_id) AS INTEGER) AS rank
  FROM (""" + FILTER_CATALOG_SQL + """)) WHERE rank <= 200"""

# DuckDB SQL: responses landed more than once.
DUPLICATE_LANDINGS_SQL = """SELECT 'search' AS source, response_id, count(*) AS copies FROM search_pages
  GROUP BY response_id HAVING count(*) > 1
UNION ALL
SELECT 'detail', response_id, count(*) FROM detail_pages GROUP BY response_id HAVING count(*) > 1"""

# DuckDB SQL: hits of every usable search page (deduplicated landings), with their position.
EXPLODE_SEARCH_PAGES_SQL = """WITH pages AS (SELECT DISTINCT ON (response_id) * FROM search_pages),
arrays AS (
  SELECT response_id, run_id, year, page_no, CAST(json_extract(body, '$.items') AS JSON[]) AS arr
  FROM pages WHERE status < 400 AND json_valid(body)),
positions AS (SELECT *, generate_subscripts(arr, 1) AS i FROM arrays)
SELECT response_id, run_id, year, page_no, CAST(i - 1 AS INTEGER) AS pos,
  json_extract_string(arr[i], '$.id.kind') AS hit_kind,
  json_extract_string(arr[i], '$.id.videoId') AS video_id,
  json_extract_string(arr[i], '$.id.playlistId') AS playlist_id
FROM positions"""

# DuckDB SQL: the first 200 hits per (run_id, year) in page order.
CAP_SEARCH_HITS_SQL = ("WITH hits AS (" + EXPLODE_SEARCH_PAGES_SQL + """)
SELECT run_id, year, rank, hit_kind, video_id, playlist_id FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id, year ORDER BY page_no, pos) AS INTEGER) AS rank
  FROM hits) WHERE rank <= 200""")

EXTRACT_VIDEO_IDS_SQL = ("SELECT run_id, year, rank, video_id FROM (" + CAP_SEARCH_HITS_SQL
                         + ") WHERE video_id IS NOT NULL")

# DuckDB SQL: unusable responses of both tables with their first failure reason.
FAILED_RESPONSES_SQL = """WITH s AS (SELECT DISTINCT ON (response_id) 'search' AS source, response_id, run_id, year,
    page_no AS seq, status, body FROM search_pages),
d AS (SELECT DISTINCT ON (response_id) 'detail' AS source, response_id, run_id, year, batch_no AS seq, status, body
    FROM detail_pages),
b AS (SELECT * FROM s UNION ALL SELECT * FROM d)
SELECT source, response_id, run_id, year, seq, status, reason FROM (
  SELECT *, CASE WHEN status >= 400 THEN 'http_error'
                 WHEN NOT coalesce(json_valid(body), false) THEN 'invalid_json'
                 WHEN NOT coalesce(list_contains(json_keys(body), 'items'), false) THEN 'no_items' END AS reason
  FROM b) WHERE reason IS NOT NULL"""

# DuckDB SQL: per (run_id, year) searched ids against the catalog's top candidates.
CATALOG_SEARCH_OVERLAP_SQL = ("WITH cand AS (" + TOP_CANDIDATES_SQL + "), req AS (" + EXTRACT_VIDEO_IDS_SQL + """),
searched AS (SELECT DISTINCT run_id, year, video_id FROM req),
per_year AS (SELECT year, count(*) AS candidates FROM cand GROUP BY year)
SELECT s.run_id, s.year, count(*) AS searched, COALESCE(any_value(p.candidates), 0) AS candidates,
  count(c.video_id) AS both, count(*) - count(c.video_id) AS only_search
FROM searched s LEFT JOIN cand c ON c.year = s.year AND c.video_id = s.video_id
LEFT JOIN per_year p ON p.year = s.year
GROUP BY s.run_id, s.year""")

# DuckDB common table expression ``ditems``: items of usable detail pages with position.
DETAIL_ITEMS_CTE = """dpages AS (SELECT DISTINCT ON (response_id) * FROM detail_pages),
darr AS (SELECT response_id, run_id, year, batch_no, CAST(json_extract(body, '$.items') AS JSON[]) AS arr
  FROM dpages WHERE status < 400 AND json_valid(body)),
ditems AS (SELECT response_id, run_id, year, batch_no, CAST(i - 1 AS INTEGER) AS pos,
  json_extract_string(arr[i], '$.id') AS id, json_extract_string(arr[i], '$.statistics.viewCount') AS view_count_text
  FROM (SELECT *, generate_subscripts(arr, 1) AS i FROM darr))"""

LOOKUP_VIDEO_DETAILS_SQL = ("WITH req AS (" + EXTRACT_VIDEO_IDS_SQL + "), " + DETAIL_ITEMS_CTE + """
SELECT run_id, year, response_id, pos, id, view_count_text FROM ditems d
WHERE EXISTS (SELECT 1 FROM req r WHERE r.run_id = d.run_id AND r.year = d.year AND r.video_id = d.id)""")

MISSING_DETAIL_IDS_SQL = ("WITH req AS (" + EXTRACT_VIDEO_IDS_SQL + "), " + DETAIL_ITEMS_CTE + """
SELECT run_id, year, video_id, count(*) AS requests FROM req r
WHERE NOT EXISTS (SELECT 1 FROM ditems d WHERE r.run_id = d.run_id AND r.year = d.year AND r.video_id = d.id)
GROUP BY run_id, year, video_id""")


def latest_details(spark: SparkSession, folder: str) -> DataFrame:
    """The latest detail item per (year, id) over all runs: the batch form of the detail stream."""
    return B.latest_details(B.explode_detail_pages(_detail(spark, folder), copies=True)).select(
        "year", "id", "fetched_at", "response_id", "snippet", "statistics")
