"""Declared schemas of the lake's tables and of the JSON documents it parses."""

from __future__ import annotations

from pyspark.sql import types as T

SNIPPET = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("publishedAt", T.StringType()),
    T.StructField("channelId", T.StringType()),
    T.StructField("channelTitle", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

STATISTICS = T.StructType([
    T.StructField("viewCount", T.StringType()),
    T.StructField("likeCount", T.StringType()),
    T.StructField("favoriteCount", T.StringType()),
    T.StructField("commentCount", T.StringType()),
])

# A video item as found in detail responses, bronze files and bronze lines.
VIDEO_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("snippet", SNIPPET),
    T.StructField("statistics", STATISTICS),
])

# The same item with `tags` kept as raw JSON text, so that a scalar string
# (which does not fit ARRAY<STRING>) survives parsing.
VIDEO_ITEM_RAW_TAGS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("snippet", T.StructType([
        T.StructField("tags", T.StringType()),
    ])),
])

SEARCH_BODY = T.StructType([
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("id", T.StructType([
            T.StructField("kind", T.StringType()),
            T.StructField("videoId", T.StringType()),
            T.StructField("playlistId", T.StringType()),
        ])),
    ]))),
    T.StructField("nextPageToken", T.StringType()),
])

DETAIL_BODY = T.StructType([T.StructField("items", T.ArrayType(VIDEO_ITEM))])
DETAIL_BODY_RAW_TAGS = T.StructType([T.StructField("items", T.ArrayType(VIDEO_ITEM_RAW_TAGS))])

# One bronze JSON Lines row as landed: the item plus its file and position.
BRONZE_LINE = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("snippet", SNIPPET),
    T.StructField("statistics", STATISTICS),
])

# A bronze JSON Lines record as this library writes it (year comes from the folder).
BRONZE_RECORD = T.StructType([
    T.StructField("pos", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("snippet", SNIPPET),
    T.StructField("statistics", STATISTICS),
])

BRONZE_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.StringType()),
])

SILVER_COLUMNS = [
    "year", "video_id", "title", "channel_name",
    "view_count", "like_count", "comment_count", "snippet_tags",
]

SILVER = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("snippet_tags", T.StringType()),
])

TREND_COLUMNS = [
    "year", "genre", "videos", "total_views", "avg_views",
    "total_likes", "total_comments", "avg_engagement",
]
KPI_COLUMNS = [
    "year", "total_videos", "total_views", "avg_views",
    "total_likes", "total_comments", "avg_engagement",
]
COVERAGE_COLUMNS = [
    "year", "total_views", "other_views", "other_views_share", "classified_views_share",
]

# Landed API responses as stored in the landing tables.
LANDED_SEARCH = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

LANDED_DETAIL = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
