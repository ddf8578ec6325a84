"""Bronze ingest as table operators: landed API responses and the video catalog -> bronze items.

Search and detail responses are landed as rows (one per response, possibly
landed more than once). Every step below is a join, a grouping or a small
window over those rows, so all runs and years are processed in one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipstat import schemas as S
from clipstat.functions.timestamps import utc_year, utc_year_start
from clipstat.operators.ranking import keep_last_at_first, top_n_per_group
from clipstat.sources.bronze import is_json, parse_items_with_tags

DEFAULT_YEARS = (2015, 2016, 2017, 2018, 2019)
MUSIC_CATEGORY = "10"
SEARCH_CAP = 200
ITEM_COLUMNS = ["id", "snippet", "statistics"]


def failure_reason(status: Column, body: Column) -> Column:
    """'http_error', 'invalid_json', 'no_items' or NULL for a usable response."""
    has_items = F.coalesce(F.array_contains(F.json_object_keys(body), "items"), F.lit(False))
    return (F.when(status >= 400, F.lit("http_error"))
            .when(~is_json(body), F.lit("invalid_json"))
            .when(~has_items, F.lit("no_items")))


def page_failed(status: Column, body: Column) -> Column:
    """A page fails on an HTTP error or a body that is not valid JSON."""
    return (status >= 400) | ~is_json(body)


def explode_search_pages(search_pages: DataFrame) -> DataFrame:
    """One row per hit of each usable search page, with its 0-based position.

    Repeated landings are identical copies. They are dropped after parsing,
    so that no response body is sorted or shuffled.
    """
    return explode_hits(search_pages.withColumn("hits", search_hits(F.col("status"), F.col("body")))).dropDuplicates(
        ["response_id", "pos"])


def search_hits(status: Column, body: Column) -> Column:
    """The hits of a search response; null for one that failed."""
    return F.when(~page_failed(status, body), F.from_json(body, S.SEARCH_BODY)["items"])


def explode_hits(pages: DataFrame) -> DataFrame:
    """One row for each of a page's ``hits``."""
    return (pages.select("response_id", "run_id", "year", "page_no", F.posexplode("hits").alias("pos", "hit"))
            .select("response_id", "run_id", "year", "page_no", F.col("pos").cast("int").alias("pos"),
                    F.col("hit.id.kind").alias("hit_kind"), F.col("hit.id.videoId").alias("video_id"),
                    F.col("hit.id.playlistId").alias("playlist_id")))


def explode_detail_pages(detail_pages: DataFrame, copies: bool = False) -> DataFrame:
    """One row per item of each usable detail page; tags that are a JSON string become a list.

    With ``copies`` the items of repeated landings stay. That saves a shuffle
    where a later minimum, maximum or distinct count makes them harmless.
    """
    pages = detail_pages.where(~page_failed(F.col("status"), F.col("body")))
    items = parse_items_with_tags(F.col("body"), S.DETAIL_BODY, S.DETAIL_BODY_RAW_TAGS, field="items")
    rows = (pages.select("response_id", "run_id", "year", "batch_no", "fetched_at",
                         F.posexplode(items).alias("pos", "item"))
            .select("response_id", "run_id", "year", "batch_no", F.col("pos").cast("int").alias("pos"),
                    "fetched_at", F.col("item.id").alias("id"), F.col("item.snippet").alias("snippet"),
                    F.col("item.statistics").alias("statistics")))
    return rows if copies else rows.dropDuplicates(["response_id", "pos"])


def failed_responses(search_pages: DataFrame | None, detail_pages: DataFrame | None) -> DataFrame:
    """Quarantine list: each unusable response once, with its first failure reason.

    Either table may be None when only one kind of response is at hand.
    """
    def one(pages: DataFrame, source: str, seq: str) -> DataFrame:
        df = pages.withColumn("reason", failure_reason(F.col("status"), F.col("body")))
        return failure_rows(df, source, seq).dropDuplicates(["response_id"])
    parts = []
    if search_pages is not None:
        parts.append(one(search_pages, "search", "page_no"))
    if detail_pages is not None:
        parts.append(one(detail_pages, "detail", "batch_no"))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def failure_rows(pages: DataFrame, source: str, seq: str) -> DataFrame:
    """The quarantine rows of the pages that have a ``reason``."""
    return pages.where(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"), "response_id", "run_id", "year", F.col(seq).alias("seq"), "status", "reason")


def duplicate_landings(search_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Responses landed more than once, with the number of copies."""
    def one(pages: DataFrame, source: str) -> DataFrame:
        return (pages.groupBy("response_id").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1).select(F.lit(source).alias("source"), "response_id", "copies"))
    return one(search_pages, "search").unionByName(one(detail_pages, "detail"))


def search_walk(search_pages: DataFrame, cap: int = SEARCH_CAP) -> DataFrame:
    """Replays the page-token walk of each (run_id, year) over the landed pages.

    Pages are visited from page_no 0 while every earlier page was usable, had
    a next-page token and left the hit count below ``cap``, and no page
    number was skipped. Returns one row per visited page with its hits, the
    cumulative hits and whether the walk ended there and how.
    """
    failed = page_failed(F.col("status"), F.col("body"))
    parsed = F.from_json(F.col("body"), S.SEARCH_BODY)
    p = search_pages.select("run_id", "year", "page_no", "response_id",
                            failed.alias("failed"),
                            F.when(failed, F.lit(0)).otherwise(F.coalesce(F.size(parsed["items"]), F.lit(0)))
                            .cast("long").alias("hits"),
                            F.when(failed, F.lit(False)).otherwise(parsed["nextPageToken"].isNotNull()).alias("has_next"))
    # A negative size means a null items list: no hits.
    p = p.withColumn("hits", F.greatest(F.col("hits"), F.lit(0).cast("long"))).dropDuplicates(["response_id"])
    w = Window.partitionBy("run_id", "year").orderBy("page_no", "response_id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    blocked = (F.col("failed") | ~F.col("has_next")).cast("int")
    p = (p.withColumn("idx", F.row_number().over(w) - 1)
         .withColumn("hits_before", F.coalesce(F.sum("hits").over(before), F.lit(0).cast("long")))
         .withColumn("blocked_before", F.coalesce(F.max(blocked).over(before), F.lit(0)))
         .withColumn("gap_before", F.coalesce(F.max((F.col("page_no") != F.col("idx")).cast("int")).over(
             w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))))
    visited = p.where((F.col("gap_before") == 0) & (F.col("blocked_before") == 0) & (F.col("hits_before") < cap))
    return visited.withColumn("hits_through", F.col("hits_before") + F.when(F.col("failed"), 0).otherwise(F.col("hits")))


def search_request_replay(search_pages: DataFrame, cap: int = SEARCH_CAP) -> DataFrame:
    """Per (run_id, year): pages requested, hits counted and why the walk stopped."""
    pairs = search_pages.select("run_id", "year").distinct()
    visited = search_walk(search_pages, cap)
    last = visited.groupBy("run_id", "year").agg(
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.max(F.struct("page_no", "failed", "hits_through", "has_next")).alias("last"))
    outcome = (F.when(F.col("last.failed"), F.lit("failed"))
               .when(F.col("last.hits_through") >= cap, F.lit("cap"))
               .when(~F.col("last.has_next"), F.lit("last_page"))
               .otherwise(F.lit("missing_page")))
    return (pairs.join(last, ["run_id", "year"], "left")
            .select("run_id", "year", F.coalesce("pages", F.lit(0)).alias("pages"),
                    F.coalesce(F.col("last.hits_through"), F.lit(0)).cast("int").alias("hits"),
                    F.when(F.col("last").isNull(), F.lit("missing_page")).otherwise(outcome).alias("outcome")))


def cap_search_hits(hits: DataFrame, cap: int = SEARCH_CAP) -> DataFrame:
    """The first ``cap`` hits of each (run_id, year) in (page_no, pos) order, any kind."""
    return top_n_per_group(hits, ["run_id", "year"], [F.col("page_no"), F.col("pos")], cap, "rank") \
        .select("run_id", "year", "rank", "hit_kind", "video_id", "playlist_id")


def extract_video_ids(capped: DataFrame) -> DataFrame:
    """Capped hits that carry a video id, rank kept, duplicates kept."""
    return capped.where(F.col("video_id").isNotNull()).select("run_id", "year", "rank", "video_id")


def lookup_video_details(requested: DataFrame, details: DataFrame) -> DataFrame:
    """Detail items of the same (run_id, year) whose id was requested; others vanish.

    The requested side is reduced to distinct keys first and joined as a left
    semi join, so a repeated request never duplicates an item. Catalyst/AQE
    choose a broadcast only when the measured key side is small enough.
    """
    keys = requested.select("run_id", "year", F.col("video_id").alias("id")).distinct()
    return (details.join(keys, ["run_id", "year", "id"], "left_semi")
            .select("run_id", "year", "response_id", "pos", "id",
                    F.col("statistics.viewCount").alias("view_count_text")))


def dedup_keep_last_details(details: DataFrame) -> DataFrame:
    """One item per (run_id, year, id): last version's fields at the first one's position."""
    return keep_last_at_first(details, ["run_id", "year", "id"], ["batch_no", "pos"],
                              ["snippet", "statistics"], ["first_batch", "first_pos"])


def missing_detail_ids(requested: DataFrame, details: DataFrame) -> DataFrame:
    """Requested ids with no detail item in their run and year, and how often they were asked for."""
    counts = requested.groupBy("run_id", "year", "video_id").agg(F.count(F.lit(1)).alias("requests"))
    answered = details.select("run_id", "year", F.col("id").alias("video_id")).where(F.col("video_id").isNotNull())
    return counts.join(answered, ["run_id", "year", "video_id"], "left_anti")


def complete_pairs(search_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """(run_id, year, last_at): pairs with detail pages of which no search or detail page failed.

    ``last_at`` is when the pair's last detail page arrived.
    """
    failed = page_failed(F.col("status"), F.col("body"))
    searches = search_pages.where(failed).select("run_id", "year").distinct()
    details = (detail_pages.select("run_id", "year", "fetched_at", failed.alias("failed")).groupBy("run_id", "year")
               .agg(F.max("fetched_at").alias("last_at"), F.bool_or("failed").alias("failed")))
    return details.where("NOT failed").drop("failed").join(searches, ["run_id", "year"], "left_anti")


def removed_videos(search_pages: DataFrame, detail_pages: DataFrame, cap: int = SEARCH_CAP) -> DataFrame:
    """(video_id): videos that the source no longer returns.

    A complete pair of run and year asked for the video and got no item for
    it, and no response after that pair's last one has it. Failed requests
    prove nothing, so incomplete pairs remove no video.
    """
    requested = (extract_video_ids(cap_search_hits(explode_search_pages(search_pages), cap))
                 .select("run_id", "year", "video_id").distinct())
    items = explode_detail_pages(detail_pages, copies=True).where("id IS NOT NULL")
    seen = items.groupBy("run_id", "year", F.col("id").alias("video_id")).agg(F.max("fetched_at").alias("seen_at"))
    missing = (requested.join(complete_pairs(search_pages, detail_pages), ["run_id", "year"])
               .join(seen, ["run_id", "year", "video_id"], "left_anti")
               .groupBy("video_id").agg(F.max("last_at").alias("missing_at")))
    latest = seen.groupBy("video_id").agg(F.max("seen_at").alias("seen_at"))
    return (missing.join(latest, "video_id", "left").where("seen_at IS NULL OR seen_at <= missing_at")
            .select("video_id"))


def walk_ids(search_pages: DataFrame, cap: int = SEARCH_CAP,
             hits: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(kept ids, failed pairs) of the page-token walk.

    Kept ids are the first ``cap`` hits of the visited pages that carry a
    video id; a pair whose walk met a failed page is listed as failed and
    keeps nothing. ``hits`` may pass in explode_search_pages' result when the
    caller already has it.
    """
    visited = search_walk(search_pages, cap)
    failed_pairs = visited.where("failed").select("run_id", "year").distinct()
    visited_pages = visited.where(~F.col("failed")).select("response_id")
    hits = explode_search_pages(search_pages) if hits is None else hits
    hits = hits.join(visited_pages, "response_id", "left_semi")
    hits = hits.join(failed_pairs, ["run_id", "year"], "left_anti")
    kept = extract_video_ids(cap_search_hits(hits, cap))
    return kept, failed_pairs


def land_items(answers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the last answer's snippet and statistics, ``pos`` in first-answer order."""
    first_last = keep_last_at_first(answers, keys, ["batch_no", "pos"], ["snippet", "statistics"],
                                    ["first_batch", "first_pos"])
    group = [k for k in keys if k != "id"]
    w = Window.partitionBy(*group).orderBy("first_batch", "first_pos")
    return first_last.select(*group, (F.row_number().over(w) - 1).cast("long").alias("pos"), "id",
                             "snippet", "statistics")


def answers_for(kept: DataFrame, details: DataFrame) -> DataFrame:
    """Bronze rows from kept ids and exploded detail items of the same (run_id, year)."""
    keys = kept.select("run_id", "year", F.col("video_id").alias("id")).distinct()
    answers = details.join(keys, ["run_id", "year", "id"], "left_semi")
    return land_items(answers, ["run_id", "year", "id"]).select("run_id", "year", "pos", *ITEM_COLUMNS)


def bronze_ingest_pages(search_pages: DataFrame, detail_pages: DataFrame, cap: int = SEARCH_CAP) -> DataFrame:
    """Bronze items per (run_id, year) from the landed search and detail responses."""
    kept, _ = walk_ids(search_pages, cap)
    return answers_for(kept, explode_detail_pages(detail_pages, copies=True))


def ingest_audit(search_pages: DataFrame, detail_pages: DataFrame, cap: int = SEARCH_CAP) -> DataFrame:
    """Per (run_id, year): ids requested, distinct ids, ids answered, rows landed, failed search.

    The responses are exploded once and the walk is replayed once; every
    count is derived from those shared pieces.
    """
    pairs = search_pages.select("run_id", "year").distinct()
    hits = explode_search_pages(search_pages)
    details = explode_detail_pages(detail_pages, copies=True)
    requested = extract_video_ids(cap_search_hits(hits, cap))
    req = requested.groupBy("run_id", "year").agg(F.count(F.lit(1)).alias("requested"),
                                                 F.countDistinct("video_id").alias("distinct_requested"))
    returned = (lookup_video_details(requested, details)
                .groupBy("run_id", "year").agg(F.countDistinct("id").alias("returned")))
    kept, failed_pairs = walk_ids(search_pages, cap, hits)
    landed = answers_for(kept, details).groupBy("run_id", "year").agg(F.count(F.lit(1)).alias("landed"))
    failed = failed_pairs.withColumn("search_failed", F.lit(True))
    zero = F.lit(0).cast("long")
    return (pairs.join(req, ["run_id", "year"], "left").join(returned, ["run_id", "year"], "left")
            .join(landed, ["run_id", "year"], "left").join(failed, ["run_id", "year"], "left")
            .select("run_id", "year",
                    F.coalesce("requested", zero).alias("requested"),
                    F.coalesce("distinct_requested", zero).alias("distinct_requested"),
                    F.coalesce("returned", zero).alias("returned"),
                    F.coalesce("landed", zero).alias("landed"),
                    F.coalesce("search_failed", F.lit(False)).alias("search_failed")))


def run_order(search_pages: DataFrame) -> DataFrame:
    """(run_id, started_at): a run starts at the earliest fetch among its search pages."""
    return search_pages.groupBy("run_id").agg(F.min("fetched_at").alias("started_at"))


def merge_runs(bronze: DataFrame, runs: DataFrame) -> DataFrame:
    """For each year, the rows of the latest run (by start, then run_id) that landed rows for it.

    Only per-(run, year) counts cross the shuffle to choose the run; the rows
    themselves are then kept with a semi join.
    """
    produced = bronze.select("run_id", "year").distinct().join(runs, "run_id")
    current = produced.groupBy("year").agg(F.max(F.struct("started_at", "run_id")).alias("c")) \
        .select("year", F.col("c.run_id").alias("run_id"))
    return bronze.join(current, ["year", "run_id"], "left_semi")


def filter_catalog(catalog: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Music videos (kind 'video', category '10') published within one of ``years`` (UTC).

    Bounds are half-open timestamps on the raw column, so Parquet min/max
    statistics can skip row groups; the year is then the bound that matched.
    """
    ys = sorted(int(y) for y in years)
    ts = F.col("published_at")
    df = catalog.where((F.col("kind") == "video") & (F.col("category_id") == MUSIC_CATEGORY)
                       & (ts >= utc_year_start(ys[0])) & (ts < utc_year_start(ys[-1] + 1)))
    year = utc_year(ts)
    return df.where(year.isin(ys)).select(year.cast("int").alias("year"), "video_id", "published_at",
                                          "view_count", "channel_id")


def top_candidates_per_year(filtered: DataFrame, n: int = SEARCH_CAP) -> DataFrame:
    """The ``n`` most-viewed catalog videos per year (nulls last, ties by id) with rank."""
    return top_n_per_group(filtered, ["year"], [F.col("view_count").desc_nulls_last(), F.col("video_id")],
                           n, "rank").select("year", "rank", "video_id", "view_count")


def bronze_ingest_catalog(candidates: DataFrame, details: DataFrame) -> DataFrame:
    """Candidates with their latest detail answer from any run (by fetched_at, response_id, pos).

    The candidate list has at most ``n`` rows per year, a proven bound, so it
    is broadcast and the detail items are filtered without a shuffle; only
    answers of candidates reach the aggregation.
    """
    cand = candidates.select("year", "rank", F.col("video_id").alias("id"))
    ids = F.broadcast(cand.select("id").distinct())
    answers = details.join(ids, "id", "left_semi")
    latest = answers.groupBy("id").agg(
        F.max(F.struct("fetched_at", "response_id", "pos", "snippet", "statistics")).alias("a"))
    return (F.broadcast(cand).join(latest, "id")
            .select("year", "rank", "id", F.col("a.snippet").alias("snippet"),
                    F.col("a.statistics").alias("statistics")))


def latest_details(details: DataFrame) -> DataFrame:
    """The latest item per (year, id) over all runs, latest by (fetched_at, response_id, pos)."""
    from clipstat.operators.ranking import keep_last
    return keep_last(details, ["year", "id"], ["fetched_at", "response_id", "pos"], ["snippet", "statistics"])
