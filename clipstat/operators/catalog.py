"""The video catalog brought up to date from lookup answers, and a directory of its channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstat.functions.counts import coerce_count, parse_count
from clipstat.functions.timestamps import parse_published_at
from clipstat.operators.bronze import MUSIC_CATEGORY, explode_detail_pages
from clipstat.operators.silver import usable_items


def refresh_catalog(catalog: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """The catalog with views, publication time and channel from each video's latest answer, and new videos.

    What an answer lacks stays as it was. Searches ask only for music videos,
    so that is what new ones are. ``refreshed_at`` is null without an answer.
    """
    answers = explode_detail_pages(detail_pages, copies=True).where("id IS NOT NULL")
    latest = answers.groupBy("id").agg(F.max(F.struct(
        "fetched_at", "response_id", "pos", F.col("statistics.viewCount").alias("views"),
        F.col("snippet.publishedAt").alias("published"), F.col("snippet.channelId").alias("channel"))).alias("a"))
    known = F.col("video_id").isNotNull()
    kept = lambda column, value: F.when(known, F.col(column)).otherwise(F.lit(value)).alias(column)
    return catalog.join(latest, F.col("video_id") == F.col("id"), "full").select(
        F.coalesce("video_id", "id").alias("video_id"), kept("kind", "video"), kept("category_id", MUSIC_CATEGORY),
        F.coalesce(parse_published_at(F.col("a.published")), "published_at").alias("published_at"),
        F.coalesce(parse_count(F.col("a.views")), "view_count").alias("view_count"),
        F.coalesce("a.channel", "channel_id").alias("channel_id"), "default_language",
        F.col("a.fetched_at").alias("refreshed_at"))


def channel_directory(bronze_items: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per channel id: its last and all its names, its landed videos with their last views, and its catalog videos.

    A large channel's rows are reduced by video before they meet.
    """
    items = usable_items(bronze_items).where("snippet.channelId IS NOT NULL").select(
        F.col("snippet.channelId").alias("channel_id"), "id", "landed_at", "source_file", "pos",
        F.col("snippet.channelTitle").alias("title"), F.col("statistics.viewCount").alias("views"))
    order = ["landed_at", "source_file", "pos"]
    names = items.groupBy("channel_id").agg(
        F.max(F.when(F.col("title").isNotNull(), F.struct(*order, "title"))).alias("last"),
        F.sort_array(F.collect_set("title")).alias("names"))
    videos = items.where("id IS NOT NULL").groupBy("channel_id", "id").agg(F.max(F.struct(*order, "views")).alias("last"))
    landed = videos.groupBy("channel_id").agg(
        F.count("*").alias("videos"), F.sum(coerce_count(F.col("last.views")).cast("decimal(20,0)")).alias("exact"))
    known = catalog.select("channel_id", F.col("video_id").alias("id")).join(
        videos.select("channel_id", "id", F.lit(True).alias("landed")), ["channel_id", "id"], "left")
    listed = known.groupBy("channel_id").agg(F.count("*").alias("catalog_videos"),
                                             F.count_if(F.col("landed").isNull()).alias("not_landed"))
    zero = F.lit(0).cast("long")
    return (names.join(landed, "channel_id", "left").join(listed, "channel_id", "full").select(
        "channel_id", F.col("last.title").alias("channel_name"),
        F.coalesce("names", F.array().cast("array<string>")).alias("names"), F.coalesce("videos", zero).alias("videos"),
        F.when(F.col("videos").isNull(), zero).otherwise(F.col("exact").try_cast("long")).alias("total_views"),
        F.coalesce("catalog_videos", zero).alias("catalog_videos"), F.coalesce("not_landed", zero).alias("not_landed")))
