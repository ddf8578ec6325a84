"""Further reports over silver, bronze and the catalog: channels, tags, concentration, quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipstat.functions.paths import year_from_path
from clipstat.functions.counts import coerce_count, count_text_kind, is_fractional_number, is_negative_number
from clipstat.functions.timestamps import utc_year
from clipstat.operators.ranking import keep_first, top_n_per_group
from clipstat.operators.silver import COUNT_FIELDS


def channel_year_kpis(engaged: DataFrame) -> DataFrame:
    """Per (year, channel_name), null names included: count, sums and mean engagement.

    A channel can own a large share of a year; the partial aggregate keeps
    that group to one buffer per task before the shuffle.
    """
    return engaged.groupBy("year", "channel_name").agg(
        F.count("video_id").alias("videos"), F.sum("view_count").alias("total_views"),
        F.sum("like_count").alias("total_likes"), F.sum("comment_count").alias("total_comments"),
        F.avg("engagement_rate").alias("avg_engagement"))


def top_channels_by_year(channel_kpis: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` named channels with the most views per year, ties by name."""
    named = channel_kpis.where(F.col("channel_name").isNotNull())
    return top_n_per_group(named, ["year"], [F.col("total_views").desc(), F.col("channel_name")], n, "rank") \
        .select("year", "rank", "channel_name", "videos", "total_views")


def video_year_history(silver: DataFrame) -> DataFrame:
    """Videos present in at least two silver years: their years, first year and peak views."""
    return (silver.where(F.col("video_id").isNotNull())
            .groupBy("video_id")
            .agg(F.array_sort(F.collect_set("year")).alias("years"), F.min("year").alias("first_year"),
                 F.max("view_count").alias("max_views"))
            .where(F.size("years") >= 2))


def silver_tags(winning_items: DataFrame, *carry: str) -> DataFrame:
    """(year, video_id, tag) and ``carry`` once per tag of each silver row; empty tags skipped."""
    return (winning_items.select("year", "video_id", *carry, F.explode(F.array_distinct("tags")).alias("tag"))
            .where(F.col("tag").isNotNull() & (F.col("tag") != "")))


def tag_counts_by_year(tags: DataFrame) -> DataFrame:
    """Per (year, tag): how many silver rows carry the tag."""
    return tags.groupBy("year", "tag").agg(F.count(F.lit(1)).alias("videos"))


def top_tags_by_genre(tags_with_genre: DataFrame, n: int = 10) -> DataFrame:
    """Per (year, genre): the ``n`` tags carried by most rows, ties by tag."""
    counts = tags_with_genre.groupBy("year", "genre", "tag").agg(F.count(F.lit(1)).alias("videos"))
    return top_n_per_group(counts, ["year", "genre"], [F.col("videos").desc(), F.col("tag")], n, "rank") \
        .select("year", "genre", "rank", "tag", "videos")


def _value_range(value: Column) -> Column:
    """Numbers the ranges that whole numbers fall into, in their order: a size and its 11 leading bits."""
    size = F.abs(F.greatest(value, F.lit(-(2**63 - 1))))
    cut = F.greatest(F.length(F.bin(size)) - 11, F.lit(0)).cast("int")
    place = cut * 2048 + F.call_function("shiftright", size, cut)
    return F.when(value >= 0, place).otherwise(-1 - place)


def view_concentration(silver: DataFrame) -> DataFrame:
    """Per year: share of views held by the top ceil(n/100) videos by views (ties by id).

    The head sum does not depend on how ties are broken, only on the k-th
    largest view count. It is found in two steps of counting, without ranking
    rows: counts by range of values (a fixed number of ranges) show which
    range holds it, and counts by value inside that range give the rest.
    """
    ranged = silver.select("year", "view_count", _value_range(F.col("view_count")).alias("range"))
    ranges = ranged.groupBy("year", "range").agg(F.count("*").alias("cnt"), F.sum("view_count").alias("views"))
    whole = Window.partitionBy("year")
    above = whole.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    placed = (ranges.withColumn("videos", F.sum("cnt").over(whole))
              .withColumn("total_views", F.sum("views").over(whole))
              .withColumn("above", F.coalesce(F.sum("cnt").over(above), F.lit(0)))
              .withColumn("above_views", F.coalesce(F.sum("views").over(above), F.lit(0)))
              .withColumn("top_n", F.ceil(F.col("videos") / 100).cast("long")))
    # One row for each year: the range that holds its k-th largest count.
    edge = placed.where((F.col("above") < F.col("top_n")) & (F.col("above") + F.col("cnt") >= F.col("top_n"))) \
        .select("year", "range", "videos", "top_n", "total_views", "above", "above_views")
    values = (ranged.join(F.broadcast(edge.select("year", "range")), ["year", "range"])
              .groupBy("year", "view_count").agg(F.count("*").alias("cnt")).join(F.broadcast(edge), "year"))
    larger = whole.orderBy(F.desc("view_count")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("top_n") - F.col("above") - F.coalesce(F.sum("cnt").over(larger), F.lit(0))
    head = (values.withColumn("taken", F.greatest(F.least("cnt", left), F.lit(0)))
            .groupBy("year", "videos", "top_n", "total_views", "above_views")
            .agg(F.sum(F.col("taken") * F.col("view_count")).alias("inside")))
    return (head.withColumn("head_views", F.col("above_views") + F.col("inside"))
            .select("year", "videos", "top_n", "head_views", "total_views",
                    F.when(F.col("total_views") != 0, F.col("head_views").cast("double") / F.col("total_views")
                           .cast("double")).alias("head_share")))


def count_quality_report(usable: DataFrame) -> DataFrame:
    """Per (year, count field): rows, missing, invalid, fractional and negative raw values.

    One aggregate computes all fifteen counts per year; the three fields are
    then unpivoted into rows.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for dst, src in COUNT_FIELDS:
        t = F.col(f"statistics.{src}")
        kind = count_text_kind(t)
        aggs += [F.count_if(kind == "missing").alias(f"{dst}_missing"),
                 F.count_if(kind == "invalid").alias(f"{dst}_invalid"),
                 F.count_if(F.coalesce(is_fractional_number(t), F.lit(False))).alias(f"{dst}_fractional"),
                 F.count_if(F.coalesce(is_negative_number(t), F.lit(False))).alias(f"{dst}_negative")]
    sums = usable.groupBy("year").agg(*aggs)
    fields = F.array(*[F.struct(F.lit(dst).alias("field"), F.col("rows").alias("rows"),
                                *[F.col(f"{dst}_{m}").alias(m) for m in ("missing", "invalid", "fractional", "negative")])
                       for dst, _ in COUNT_FIELDS])
    return sums.select("year", F.inline(fields))


def catalog_year_profile(catalog: DataFrame) -> DataFrame:
    """Per (UTC publication year, kind, category): rows, null view counts and total views."""
    return (catalog.groupBy(utc_year(F.col("published_at")).alias("pub_year"), "kind", "category_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("view_count").isNull()).alias("null_views"),
                 F.coalesce(F.sum("view_count"), F.lit(0).cast("long")).alias("total_views")))


def catalog_search_overlap(candidates: DataFrame, requested: DataFrame) -> DataFrame:
    """Per (run_id, year): distinct ids searched, catalog candidates, and both."""
    searched = requested.select("run_id", "year", "video_id").distinct()
    cand = candidates.select("year", "video_id").withColumn("is_candidate", F.lit(1))
    per_year = candidates.groupBy("year").agg(F.count(F.lit(1)).alias("candidates"))
    marked = searched.join(cand, ["year", "video_id"], "left")
    counts = marked.groupBy("run_id", "year").agg(
        F.count(F.lit(1)).alias("searched"), F.count("is_candidate").alias("both"))
    return (counts.join(per_year, "year", "left")
            .select("run_id", "year", "searched", F.coalesce("candidates", F.lit(0).cast("long")).alias("candidates"),
                    "both", (F.col("searched") - F.col("both")).alias("only_search")))


def coverage_by_language(classified: DataFrame, catalog: DataFrame) -> DataFrame:
    """Genre coverage per (year, catalog default_language); unmatched videos have a null language."""
    lang = catalog.select("video_id", F.col("default_language").alias("language"))
    df = classified.join(lang, "video_id", "left")
    sums = df.groupBy("year", "language").agg(
        F.count("video_id").alias("videos"), F.sum("view_count").alias("total_views"),
        F.sum(F.when(F.col("genre") == "other", F.col("view_count")).otherwise(F.lit(0))).alias("other_views"))
    return sums.select("year", "language", "videos", "total_views", F.col("other_views").cast("long"),
                       F.when(F.col("total_views") != 0,
                              F.lit(1.0) - F.col("other_views").cast("double") / F.col("total_views").cast("double"))
                       .alias("classified_views_share"))


def view_quantiles_by_year(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per year: approximate 50th, 90th and 99th percentile of view_count (rank error 1/accuracy).

    ``percentile_approx`` keeps a bounded sketch per task and merges them, so a
    year of any size costs a fixed amount of memory.
    """
    q = F.percentile_approx("view_count", [0.5, 0.9, 0.99], accuracy)
    return (silver.groupBy("year").agg(F.count(F.lit(1)).alias("videos"), q.alias("q"))
            .select("year", "videos", F.col("q")[0].alias("p50_views"), F.col("q")[1].alias("p90_views"),
                    F.col("q")[2].alias("p99_views")))


def approx_distinct_by_year(df: DataFrame, column: str, count_name: str, estimate_name: str,
                            rsd: float = 0.01) -> DataFrame:
    """Per year: exact row count and a HyperLogLog++ estimate of distinct ``column`` values."""
    return df.groupBy("year").agg(F.count(F.lit(1)).alias(count_name),
                                  F.approx_count_distinct(column, rsd).cast("double").alias(estimate_name))


def frequent_tags(winning_items: DataFrame, support: float = 0.01) -> DataFrame:
    """Tags carried by at least ``support`` of a year's silver rows, with their counts.

    Counts are exact: a distributed partial aggregate per (year, tag) has no
    counting error and bounded memory per task, which meets the frequency
    guarantee (listed at >= support, never above the true count) outright.
    """
    n = winning_items.groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    counts = tag_counts_by_year(silver_tags(winning_items))
    return (counts.join(F.broadcast(n), "year").where(F.col("videos") >= F.lit(support) * F.col("n"))
            .select("year", "tag", "videos"))


def bronze_file_inventory(items: DataFrame) -> DataFrame:
    """Per lines file: path year, first landing, rows, distinct ids, exact repeats and null ids.

    Rows equal in (source_file, pos) are copies, so distinct rows are counted
    as distinct positions.
    """
    return (items.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("distinct_ids"), F.countDistinct("pos").alias("distinct_rows"),
        F.count_if(F.col("id").isNull()).alias("null_ids"))
        .select("source_file", year_from_path(F.col("source_file")).alias("year"), "landed_at", "rows",
                "distinct_ids", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "null_ids"))


def winning_items(usable: DataFrame) -> DataFrame:
    """The silver-winning raw item per (year, id) with its tag list, for tag reports."""
    projected = usable.select("year", "source_file", "pos", F.col("id").alias("video_id"),
                              F.col("snippet.tags").alias("tags"))
    return keep_first(projected, ["year", "video_id"], ["source_file", "pos"], ["tags"])


def video_growth_history(usable: DataFrame) -> DataFrame:
    """Per video and landing time: its views, the previous landing's, the gain and the gain per day.

    A video that is in every file would make one task's window as long as the
    table's history, so each video's history is cut into months. The last
    observation before a month is handed on to it as an extra row, which only
    serves as the predecessor of the month's first observation.
    """
    rows = usable.where("id IS NOT NULL").select(
        F.col("id").alias("video_id"), F.col("landed_at").alias("observed_at"), "source_file", "pos",
        F.col("statistics.viewCount").alias("views"))
    seen = (keep_first(rows, ["video_id", "observed_at"], ["source_file", "pos"], ["views"])
            .select("video_id", "observed_at", coerce_count("views").alias("view_count"),
                    F.trunc("observed_at", "month").alias("month"), F.lit(False).alias("handed_on")))
    last = seen.groupBy("video_id", "month").agg(F.max(F.struct("observed_at", "view_count")).alias("last"))
    by_month = Window.partitionBy("video_id").orderBy("month")
    handed = (last.select("video_id", "last", F.lead("month").over(by_month).alias("month")).where("month IS NOT NULL")
              .select("video_id", "last.observed_at", "last.view_count", "month", F.lit(True).alias("handed_on")))
    in_time = Window.partitionBy("video_id", "month").orderBy("observed_at")
    both = (seen.unionByName(handed)
            .withColumn("previous_at", F.lag("observed_at").over(in_time))
            .withColumn("previous_views", F.lag("view_count").over(in_time))
            .where("NOT handed_on")
            .withColumn("view_gain", F.try_subtract("view_count", "previous_views")))
    days = (F.unix_micros("observed_at") - F.unix_micros("previous_at")) / F.lit(86_400_000_000.0)
    return both.select("video_id", "observed_at", "view_count", "previous_at", "previous_views", "view_gain",
                       (F.col("view_gain") / days).alias("gain_per_day"))


def genre_gap_words(classified: DataFrame) -> DataFrame:
    """Per word of the rows without a genre: how many of them hold it, their views, and how many other rows do.

    Words are runs of letters, combining marks and decimal digits of any
    script, in lower case; one counts once per row.
    """
    text = F.lower(F.concat_ws(" ", F.coalesce("title", F.lit("")), F.col("snippet_tags")))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)))
    other = F.col("genre") == "other"
    return (classified.select("genre", "view_count", F.explode(words).alias("word")).groupBy("word")
            .agg(F.count_if(other).alias("other_videos"), F.sum(F.when(other, F.col("view_count"))).alias("other_views"),
                 F.count_if(~other).alias("classified_videos"))
            .where("other_videos > 0"))
