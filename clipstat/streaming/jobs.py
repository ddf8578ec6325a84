"""Streaming jobs over landing folders that receive the bronze rows and API responses as files.

Each job reads its landing folder with a declared schema, processes what is
available (``availableNow``) or runs continuously, and keeps its progress in
a checkpoint folder, so a restart resumes where the last committed
micro-batch ended. Sinks are written so that replaying a batch is harmless.

A micro-batch takes all files that have landed since the last one: its fixed
cost, and the rewriting of the buckets it touches, are then paid once for an
arrival and not once for each file. ``files_per_batch`` sets a bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstat import schemas as S
from clipstat.operators import bronze as B
from clipstat.operators import files as FL
from clipstat.operators import gold as G
from clipstat.operators import silver as SV
from clipstat.schemas import SILVER_COLUMNS
from clipstat.sources.bronze import explode_array_files
from clipstat.sources.sinks import write_by_year
from clipstat.streaming.tables import append_batch, merge_by_year

SILVER_PAYLOAD = [c for c in SILVER_COLUMNS if c not in ("year", "video_id")]
ITEM_STRUCTS = ["snippet", "statistics"]
#: The item fields that silver keeps.
SILVER_FIELDS = {"snippet": ["title", "channelTitle", "tags"], "statistics": ["viewCount", "likeCount", "commentCount"]}


def _stream(spark: SparkSession, landing: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(query_builder, checkpoint: str, available_now: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _silver_upsert(spark: SparkSession, items: DataFrame, root: str, batch_id: int, reports: bool) -> None:
    """Merges a batch of item rows into silver and refreshes the touched years' reports.

    For the reports, silver keeps each row's genre, so a row is classified
    when it arrives and not again whenever its year's trends are rebuilt.
    """
    candidates = SV.to_silver(SV.usable_items(items), keep=("source_file", "pos"))
    payload = SILVER_PAYLOAD
    if reports:
        candidates, payload = G.with_genre(candidates), [*SILVER_PAYLOAD, "genre"]
    years = merge_by_year(spark, candidates, f"{root}/silver", f"{root}/_staging", batch_id,
                          ["year", "video_id"], ["source_file", "pos"], payload)
    if reports and years:
        stored = T.StructType([candidates.schema[c] for c in (*SILVER_COLUMNS, "genre")])
        engaged = G.with_engagement(spark.read.schema(stored).parquet(f"{root}/silver").where(F.col("year").isin(years)))
        totals = G.year_and_genre_totals(engaged).repartition(1).persist()  # some twenty rows for each year
        if not totals.where("genre IS NULL AND NOT whole_year").isEmpty():
            # Some rows were stored while no reports were kept, so they have no genre yet.
            totals.unpersist()
            unlabelled = G.with_genre(engaged.where("genre IS NULL")).select(*engaged.columns)
            classified = engaged.where("genre IS NOT NULL").unionByName(unlabelled)
            totals = G.year_and_genre_totals(classified).repartition(1).persist()
        write_by_year(G.kpis(totals), f"{root}/kpis")
        write_by_year(G.music_trends(totals), f"{root}/music_trends")
        totals.unpersist()


def silver_stream_lines(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = None,
                        available_now: bool = True, reports: bool = True):
    """Upserts bronze JSON Lines rows into silver by (year, video_id) as they land.

    The winner per key is the smallest (source_file, pos) seen so far, so a
    late file that holds the true first row replaces the stored one. Rows of
    undated or non-.json files go to ``<root>/quarantine``. With ``reports``
    the kpis and music_trends tables of the touched years are rebuilt from
    silver after each batch, so replaced rows stop counting.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        append_batch(FL.quarantined_lines(batch), f"{root}/quarantine", batch_id)
        _silver_upsert(spark, batch, root, batch_id, reports)

    lines = _stream(spark, landing, S.BRONZE_LINE, files_per_batch)
    # A micro-batch brings every column of its stream; what is left out of it later has been read all the same.
    used = [F.struct(*[f"{name}.{field}" for field in fields]).alias(name) for name, fields in SILVER_FIELDS.items()]
    stream = lines.select("source_file", "pos", "landed_at", "id", *used)
    return _run(stream.writeStream.foreachBatch(each), f"{root}/_checkpoint", available_now)


def silver_stream_array(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = None,
                        available_now: bool = True):
    """Converts array-layout bronze files into silver as they land; bad files are quarantined."""
    def each(batch: DataFrame, batch_id: int) -> None:
        append_batch(FL.bronze_file_rejects(batch, None), f"{root}/quarantine", batch_id)
        items = SV.array_items(explode_array_files(batch))
        _silver_upsert(spark, items, root, batch_id, reports=False)

    stream = _stream(spark, landing, S.BRONZE_FILE, files_per_batch)
    return _run(stream.writeStream.foreachBatch(each), f"{root}/_checkpoint", available_now)


def detail_latest_stream(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = None,
                         available_now: bool = True):
    """Keeps the latest detail item per (year, id), latest by (fetched_at, response_id, pos)."""
    def each(batch: DataFrame, batch_id: int) -> None:
        items = B.explode_detail_pages(batch, copies=True)
        merge_by_year(spark, items, f"{root}/latest", f"{root}/_staging", batch_id, ["year", "id"],
                      ["fetched_at", "response_id", "pos"], ITEM_STRUCTS, keep="last")

    stream = _stream(spark, landing, S.LANDED_DETAIL, files_per_batch)
    return _run(stream.writeStream.foreachBatch(each), f"{root}/_checkpoint", available_now)


def search_hits_stream(spark: SparkSession, landing: str, root: str, files_per_batch: int | None = None,
                       available_now: bool = True):
    """Appends the hits of each newly landed search response; repeated landings are dropped.

    Deduplication by response_id is a stateful streaming operator, so a
    copy that lands long after the first is still recognised. Responses are
    parsed before it, so that no body is shuffled. Failed pages go to
    ``<root>/quarantine``.
    """
    pages = _stream(spark, landing, S.LANDED_SEARCH, files_per_batch)
    stream = pages.select(*[c for c in pages.columns if c != "body"], B.search_hits(F.col("status"), F.col("body")).alias("hits"),
                          B.failure_reason(F.col("status"), F.col("body")).alias("reason")).dropDuplicates(["response_id"])

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        append_batch(B.explode_hits(batch), f"{root}/hits", batch_id)
        append_batch(B.failure_rows(batch, "search", "page_no"), f"{root}/quarantine", batch_id)
        batch.unpersist()

    return _run(stream.writeStream.foreachBatch(each), f"{root}/_checkpoint", available_now)


def failed_responses_stream(spark: SparkSession, search_landing: str, detail_landing: str, root: str,
                            files_per_batch: int | None = None, available_now: bool = True):
    """Appends each unusable response once to the quarantine table, from both response streams."""
    search = _stream(spark, search_landing, S.LANDED_SEARCH, files_per_batch) \
        .select(F.lit("search").alias("source"), "response_id", "run_id", "year",
                F.col("page_no").alias("seq"), "status", "body")
    detail = _stream(spark, detail_landing, S.LANDED_DETAIL, files_per_batch) \
        .select(F.lit("detail").alias("source"), "response_id", "run_id", "year",
                F.col("batch_no").alias("seq"), "status", "body")
    # Only failures enter the state that recognises repeated landings.
    failed = search.unionByName(detail).withColumn("reason", B.failure_reason(F.col("status"), F.col("body"))) \
        .where(F.col("reason").isNotNull()).drop("body").dropDuplicates(["source", "response_id"])

    def each(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, f"{root}/quarantine", batch_id)

    return _run(failed.writeStream.foreachBatch(each), f"{root}/_checkpoint", available_now)
