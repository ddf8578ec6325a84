"""Gold-layer report plans over silver rows, with DuckDB SQL stating their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.functions.genres import GENRE_RULES, genre_rule_index
from clipstat.functions.text import build_search_text, normalize_text
from clipstat.operators import gold as G
from clipstat.plans.silver_plans import silver_lines


COUNT_COLUMNS = ("view_count", "like_count", "comment_count")


def video_engagement(spark: SparkSession, folder: str, on_zero_views: str = "signed_infinity",
                     columns=None) -> DataFrame:
    return G.with_engagement(silver_lines(spark, folder, columns=columns), on_zero_views)


def classified(spark: SparkSession, folder: str, split_tags: bool = False) -> DataFrame:
    """Engaged silver rows with text_clean and genre."""
    return G.with_genre(video_engagement(spark, folder), split_tags=split_tags)


def kpis(spark: SparkSession, folder: str) -> DataFrame:
    return G.kpis(video_engagement(spark, folder, columns=COUNT_COLUMNS))


def kpis_zero_view_null(spark: SparkSession, folder: str) -> DataFrame:
    return G.kpis(video_engagement(spark, folder, on_zero_views="null", columns=COUNT_COLUMNS))


def top_videos(spark: SparkSession, folder: str) -> DataFrame:
    return G.top_videos(video_engagement(spark, folder))


def search_text_clean(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_lines(spark, folder)
    return s.select("year", "video_id",
                    normalize_text(build_search_text(F.col("title"), F.col("snippet_tags"))).alias("text_clean"))


def classify_genre(spark: SparkSession, folder: str) -> DataFrame:
    return classified(spark, folder).select("year", "video_id", "genre")


def music_trends(spark: SparkSession, folder: str) -> DataFrame:
    return G.music_trends(classified(spark, folder))


def music_trends_dense(spark: SparkSession, folder: str) -> DataFrame:
    return G.music_trends(classified(spark, folder), dense=True)


def top_genre_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return G.top_genre_by_year(classified(spark, folder))


def genre_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return G.genre_coverage(classified(spark, folder))


def genre_coverage_split_tags(spark: SparkSession, folder: str) -> DataFrame:
    return G.genre_coverage(classified(spark, folder, split_tags=True))


def genre_growth(spark: SparkSession, folder: str) -> DataFrame:
    return G.genre_growth(music_trends_dense(spark, folder))


def genre_rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule: rows it matches on its own, and rows it actually labels.

    One pass computes every rule's match flag and the first matching rule;
    the 40 counts are one aggregate, then unpivoted into 20 rows.
    """
    text = search_text_clean(spark, folder).select("text_clean")
    flags = [F.col("text_clean").rlike(p) for _, p in GENRE_RULES]
    first = genre_rule_index("text_clean")
    aggs = []
    for i, cond in enumerate(flags, start=1):
        aggs.append(F.count_if(cond).alias(f"m{i}"))
        aggs.append(F.count_if(first == i).alias(f"a{i}"))
    sums = text.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("rule"), F.lit(label).alias("label"),
                              F.col(f"m{i}").alias("matched"), F.col(f"a{i}").alias("assigned"))
                     for i, (label, _) in enumerate(GENRE_RULES, start=1)])
    return sums.select(F.inline(rows))


# DuckDB SQL for the engagement rate over a ``silver`` relation; the zero-view
# cases are spelled out because DuckDB gives NaN for 0/0.
ENGAGEMENT_SQL = r"""
SELECT *, CASE
  WHEN view_count = 0 THEN CASE
    WHEN like_count::DOUBLE + comment_count::DOUBLE > 0 THEN 'Infinity'::DOUBLE
    WHEN like_count::DOUBLE + comment_count::DOUBLE < 0 THEN '-Infinity'::DOUBLE
    ELSE 0.0 END
  ELSE (like_count::DOUBLE + comment_count::DOUBLE) / view_count::DOUBLE END AS engagement_rate
FROM silver
"""

# The same with no rate for zero views.
ENGAGEMENT_NULL_SQL = r"""
SELECT *, CASE WHEN view_count <> 0
  THEN (like_count::DOUBLE + comment_count::DOUBLE) / view_count::DOUBLE END AS engagement_rate
FROM silver
"""

# DuckDB SQL for the cleaned search text of a relation with title and snippet_tags.
TEXT_CLEAN_SQL = r"""trim(regexp_replace(regexp_replace(regexp_replace(
  strip_accents(lower(COALESCE(title, '') || ' ' || COALESCE({tags}, ''))),
  '[\s\pZ\x0b\x1c-\x1f\x85]', ' ', 'g'), '[^a-z0-9 \-]', '', 'g'), ' +', ' ', 'g'))"""


def genre_case_sql(text: str) -> str:
    """The genre rules as one DuckDB CASE over the SQL expression ``text``."""
    arms = "\n".join(f"  WHEN regexp_matches({text}, '{p}') THEN '{label}'" for label, p in GENRE_RULES)
    return f"CASE\n{arms}\n  ELSE 'other' END"


def engaged_sql(silver_sql: str, split_tags: bool = False, on_zero_views: str = "signed_infinity") -> str:
    """WITH clauses defining ``silver``, ``eng`` and ``genred`` (eng plus text_clean and genre)."""
    text = TEXT_CLEAN_SQL.replace("{tags}", "replace(snippet_tags, ',', ' ')" if split_tags else "snippet_tags")
    engagement = ENGAGEMENT_SQL if on_zero_views == "signed_infinity" else ENGAGEMENT_NULL_SQL
    return (f"WITH silver AS ({silver_sql}),\neng AS ({engagement}),\n"
            f"cleaned AS (SELECT *, {text} AS text_clean FROM eng),\n"
            f"genred AS (SELECT *, {genre_case_sql('text_clean')} AS genre FROM cleaned)\n")


# Per-group measures shared by the kpis and music_trends reports.
MEASURES_SQL = """count(video_id)::BIGINT AS {count_name}, sum(view_count)::BIGINT AS total_views,
  avg(view_count) AS avg_views, sum(like_count)::BIGINT AS total_likes,
  sum(comment_count)::BIGINT AS total_comments, avg(engagement_rate) AS avg_engagement"""

KPIS_SQL = "SELECT year, " + MEASURES_SQL.replace("{count_name}", "total_videos") + " FROM eng GROUP BY year"

MUSIC_TRENDS_SQL = ("SELECT year, genre, " + MEASURES_SQL.replace("{count_name}", "videos")
                    + " FROM genred GROUP BY year, genre")

TOP_VIDEOS_SQL = """SELECT year, video_id, title, channel_name, view_count, like_count, comment_count,
  snippet_tags, engagement_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY view_count DESC, video_id ASC NULLS LAST) AS rn
  FROM eng) WHERE rn <= 5"""

TOP_GENRE_SQL = """SELECT year, genre, total_views FROM (
  SELECT year, genre, sum(view_count)::BIGINT AS total_views,
    row_number() OVER (PARTITION BY year ORDER BY sum(view_count) DESC, genre) AS rn
  FROM genred GROUP BY year, genre) WHERE rn <= 5"""

GENRE_COVERAGE_SQL = """SELECT year, sum(view_count)::BIGINT AS total_views,
  sum(CASE WHEN genre = 'other' THEN view_count ELSE 0 END)::BIGINT AS other_views,
  sum(CASE WHEN genre = 'other' THEN view_count ELSE 0 END)::DOUBLE / NULLIF(sum(view_count), 0) AS other_views_share,
  1 - sum(CASE WHEN genre = 'other' THEN view_count ELSE 0 END)::DOUBLE / NULLIF(sum(view_count), 0)
    AS classified_views_share
FROM genred GROUP BY year"""

CLASSIFY_GENRE_SQL = "SELECT year, video_id, genre FROM genred"
SEARCH_TEXT_CLEAN_SQL = "SELECT year, video_id, text_clean FROM genred"


def genre_model_unclassified(spark: SparkSession, folder: str) -> DataFrame:
    """Labels the 'other' silver videos with a model learned from the rule-labelled ones."""
    from clipstat.operators.genre_model import label_unclassified
    return label_unclassified(classified(spark, folder).select("year", "video_id", "text_clean", "genre"))


# DuckDB SQL appended to engaged_sql: trends on the full grid of years and genres.
MUSIC_TRENDS_DENSE_CTE = (", trends AS (" + MUSIC_TRENDS_SQL + """),
dense AS (
  SELECT y.year, g.genre, COALESCE(t.videos, 0) AS videos, COALESCE(t.total_views, 0) AS total_views,
    t.avg_views, COALESCE(t.total_likes, 0) AS total_likes, COALESCE(t.total_comments, 0) AS total_comments,
    t.avg_engagement
  FROM (SELECT DISTINCT year FROM trends) y CROSS JOIN (SELECT DISTINCT genre FROM trends) g
  LEFT JOIN trends t ON t.year = y.year AND t.genre = g.genre)
""")

MUSIC_TRENDS_DENSE_SQL = MUSIC_TRENDS_DENSE_CTE + "SELECT * FROM dense"

GENRE_GROWTH_SQL = MUSIC_TRENDS_DENSE_CTE + """SELECT year, genre, total_views, prev_views,
  total_views - prev_views AS change,
  CASE WHEN prev_views <> 0 THEN (total_views - prev_views)::DOUBLE / prev_views END AS growth
FROM (SELECT year, genre, total_views,
        CASE WHEN lag(year) OVER w = year - 1 THEN lag(total_views) OVER w END AS prev_views
      FROM dense WINDOW w AS (PARTITION BY genre ORDER BY year))"""


def genre_rule_hits_sql() -> str:
    """DuckDB SQL appended to engaged_sql: per rule, rows it matches and rows it labels."""
    arms = "\n".join(f"  WHEN regexp_matches(text_clean, '{p}') THEN {i}"
                     for i, (_, p) in enumerate(GENRE_RULES, start=1))
    parts = [f"SELECT CAST({i} AS INTEGER) AS rule, '{label}' AS label, "
             f"count(*) FILTER (WHERE regexp_matches(text_clean, '{p}')) AS matched, "
             f"count(*) FILTER (WHERE first_rule = {i}) AS assigned FROM ruled"
             for i, (label, p) in enumerate(GENRE_RULES, start=1)]
    return (f", ruled AS (SELECT text_clean, CASE\n{arms}\n  END AS first_rule FROM cleaned)\n"
            + "\nUNION ALL\n".join(parts))
