"""Gold reports over silver rows: engagement, KPIs, genre trends, top lists and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipstat.functions.engagement import coverage_shares, engagement_rate
from clipstat.functions.genres import classify_genre, corrected_genre
from clipstat.functions.text import build_search_text, normalize_text
from clipstat.operators.ranking import top_n_per_group
from clipstat.schemas import COVERAGE_COLUMNS, KPI_COLUMNS, SILVER_COLUMNS, TREND_COLUMNS


def with_engagement(silver: DataFrame, on_zero_views: str = "signed_infinity") -> DataFrame:
    """Silver rows plus ``engagement_rate`` = (likes + comments) / views."""
    return silver.withColumn("engagement_rate",
                             engagement_rate("view_count", "like_count", "comment_count", on_zero_views))


def with_genre(df: DataFrame, split_tags: bool = False, rules=None) -> DataFrame:
    """Adds ``text_clean`` (folded title and tags) and ``genre`` (first matching rule)."""
    text = normalize_text(build_search_text(F.col("title"), F.col("snippet_tags"), split_tags))
    return df.withColumn("text_clean", text).withColumn("genre", classify_genre(F.col("text_clean"), rules))


def _measures(count_name: str) -> list:
    """The reports' aggregates; a total outside 64 bits is null."""
    return [
        F.count("video_id").alias(count_name),
        F.try_sum("view_count").alias("total_views"),
        F.avg("view_count").alias("avg_views"),
        F.try_sum("like_count").alias("total_likes"),
        F.try_sum("comment_count").alias("total_comments"),
        F.avg("engagement_rate").alias("avg_engagement"),
    ]


def _sum_of_totals(column: str | Column) -> Column:
    """The sum of totals; null where one of them is null, or outside 64 bits."""
    return F.when(F.count(column) == F.count("*"), F.try_sum(column))


def year_and_genre_totals(classified: DataFrame) -> DataFrame:
    """What ``kpis`` and ``music_trends`` report, from one pass over the videos; both accept it in their place.

    ``whole_year`` marks the rows of years; the others are those of a year's genres.
    """
    return (classified.groupingSets([["year"], ["year", "genre"]], "year", "genre")
            .agg((F.grouping("genre") == 1).alias("whole_year"), *_measures("videos")))


def kpis(engaged_or_totals: DataFrame) -> DataFrame:
    """Per year: video count (non-null ids), sums, mean views and mean engagement.

    Accepts videos or ``year_and_genre_totals``.
    """
    df = engaged_or_totals
    if "whole_year" in df.columns:
        return df.where("whole_year").withColumnRenamed("videos", "total_videos").select(*KPI_COLUMNS)
    return df.groupBy("year").agg(*_measures("total_videos")).select(*KPI_COLUMNS)


def top_videos(engaged: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most-viewed rows per year (ties by video_id, null ids last)."""
    cols = SILVER_COLUMNS + ["engagement_rate"]
    return top_n_per_group(engaged.select(*cols), ["year"],
                           [F.col("view_count").desc(), F.col("video_id").asc_nulls_last()], n)


def music_trends(classified_or_totals: DataFrame, dense: bool = False) -> DataFrame:
    """Per observed (year, genre): the kpis measures with the count named ``videos``.

    Accepts classified videos or ``year_and_genre_totals``.
    With ``dense`` the result covers every year present times every genre
    assigned anywhere; empty pairs have zero sums and null means. The grid is
    built inside one row that holds the aggregated pairs, at most one for each
    year and genre, so the videos are read once.
    """
    df = classified_or_totals
    trends = df.where("NOT whole_year") if "whole_year" in df.columns else df.groupBy("year", "genre").agg(*_measures("videos"))
    if not dense:
        return trends.select(*TREND_COLUMNS)
    pairs = trends.agg(F.collect_list(F.struct(*TREND_COLUMNS)).alias("pairs"),
                       F.collect_set("year").alias("years"), F.collect_set("genre").alias("genres"))
    grid = (pairs.select("pairs", "genres", F.explode("years").alias("year"))
            .select("pairs", "year", F.explode("genres").alias("genre")))
    found = F.get(F.filter("pairs", lambda p: (p["year"] == F.col("year")) & (p["genre"] == F.col("genre"))), F.lit(0))
    zero = F.lit(0).cast("long")
    return grid.select("year", "genre", found.alias("t")).select(
        "year", "genre", *[F.col(f"t.{c}") if c.startswith("avg_") else F.coalesce(F.col(f"t.{c}"), zero).alias(c)
                           for c in TREND_COLUMNS[2:]])


def genre_measures(classified: DataFrame) -> DataFrame:
    """``music_trends`` with what ``kpis_of_genres`` and ``views_of_top`` need beyond it."""
    return classified.groupBy("year", "genre").agg(
        *_measures("videos"), F.count("*").alias("rows"), F.sum("engagement_rate").alias("rates"),
        F.sum(F.col("view_count").cast("double")).alias("views"), F.max("view_count").alias("most_views"))


def kpis_of_genres(measures: DataFrame) -> DataFrame:
    """The ``kpis`` report from ``genre_measures``, without reading the videos again."""
    return (measures.groupBy("year").agg(
        F.sum("videos").alias("total_videos"), _sum_of_totals("total_views").alias("total_views"),
        _sum_of_totals("total_likes").alias("total_likes"), _sum_of_totals("total_comments").alias("total_comments"),
        F.sum("rows").alias("rows"), F.sum("rates").alias("rates"), F.sum("views").alias("views"))
        .withColumn("avg_views", F.col("views") / F.col("rows"))
        .withColumn("avg_engagement", F.col("rates") / F.col("rows")).select(*KPI_COLUMNS))


def views_of_top(measures: DataFrame, n: int = 5) -> Column:
    """A filter on silver rows that the ``n`` most-viewed videos of each year pass, and few others.

    The best videos of n genres are n videos, so the n-th best video of the
    year has at least as many views as the last of these. Parquet files whose
    largest view count is below that are not read.
    """
    best = F.sort_array(F.collect_list("most_views"), asc=False)
    floors = measures.groupBy("year").agg(F.get(best, F.lit(n - 1)).alias("floor")).collect()  # one row for each year
    passes = F.lit(False)
    for r in floors:
        enough = F.lit(True) if r["floor"] is None else F.col("view_count") >= r["floor"]
        passes = passes | ((F.col("year") == r["year"]) & enough)
    return passes


def top_genre_by_year(classified_or_trends: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` genres with the most views per year, ties by genre ascending.

    Accepts classified rows or an already aggregated (year, genre, total_views)
    table such as music_trends.
    """
    df = classified_or_trends
    if "view_count" in df.columns:
        df = df.groupBy("year", "genre").agg(F.try_sum("view_count").alias("total_views"))
    return top_n_per_group(df.select("year", "genre", "total_views"), ["year"],
                           [F.col("total_views").desc(), F.col("genre").asc()], n)


def genre_coverage(classified_or_trends: DataFrame) -> DataFrame:
    """Per year: total views, views labelled 'other' and the two shares (view-weighted)."""
    df = classified_or_trends
    measure = "view_count" if "view_count" in df.columns else "total_views"
    sums = df.groupBy("year").agg(
        _sum_of_totals(measure).alias("total_views"),
        _sum_of_totals(F.when(F.col("genre") == "other", F.col(measure)).otherwise(F.lit(0))).alias("other_views"))
    other_share, classified_share = coverage_shares(F.col("other_views"), F.col("total_views"))
    return sums.select("year", "total_views", F.col("other_views").cast("long").alias("other_views"),
                       other_share.alias("other_views_share"),
                       classified_share.alias("classified_views_share")).select(*COVERAGE_COLUMNS)


def genre_correction_impact(silver: DataFrame) -> DataFrame:
    """Videos and views by year, genre, and the genre that corrected rules would give."""
    tags = F.when(F.col("snippet_tags") == "nan", "").otherwise(F.col("snippet_tags"))
    text = build_search_text(F.col("title"), tags, split_tags=True)
    both = with_genre(silver).withColumn("new_genre", corrected_genre(normalize_text(text), text))
    return both.groupBy("year", F.col("genre").alias("old_genre"), "new_genre").agg(
        F.count("video_id").alias("videos"), F.try_sum("view_count").alias("total_views"))


def genre_growth(dense_trends: DataFrame) -> DataFrame:
    """Year-over-year change of each genre's views; previous year must be the calendar year before."""
    w = Window.partitionBy("genre").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.when(prev_year == F.col("year") - 1, F.lag("total_views").over(w))
    df = dense_trends.select("year", "genre", "total_views").withColumn("prev_views", prev)
    return df.select("year", "genre", "total_views", "prev_views",
                     (F.col("total_views") - F.col("prev_views")).alias("change"),
                     F.when(F.col("prev_views") != 0,
                            (F.col("total_views") - F.col("prev_views")) / F.col("prev_views").cast("double"))
                     .alias("growth"))
