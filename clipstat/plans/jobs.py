"""Layer jobs: bronze ingest, silver and gold, each writing its layer below a root folder.

A job's output is written, then read back: the written table is the result,
and the read-back cuts the lineage so later steps (and retries after an
executor loss) start from storage instead of recomputing the whole chain.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstat import schemas as S
from clipstat.functions.paths import year_from_path
from clipstat.operators import bronze as B
from clipstat.operators import files as FL
from clipstat.operators import gold as G
from clipstat.operators import silver as SV
from clipstat.operators.history import lost_files
from clipstat.operators.ranking import report_order
from clipstat.sources.bronze import explode_array_files, explode_line_files
from clipstat.sources.large_arrays import large_file_problems, parse_piece_items, piece_items
from clipstat.sources.sinks import replace_years, write_by_year, write_report, write_table
from clipstat.sources.tables import path_exists, remove_own_folder

#: The gold reports and the columns that order their rows as written, after the year: largest first.
GOLD_REPORTS = {
    "top_videos": ["view_count"],
    "kpis": [],
    "music_trends": ["total_views"],
    "top_genre_by_year": ["total_views"],
    "genre_coverage": [],
}


def publish(report: DataFrame, gold_root: str, name: str) -> None:
    """Writes a gold report to its own folder, replacing the last one."""
    ties = ["genre"] if name == "music_trends" else []
    write_report(report, f"{gold_root}/{name}", report_order(GOLD_REPORTS[name], ties))


def read_silver(spark: SparkSession, silver_root: str) -> DataFrame:
    """The silver table with its declared schema; ``year`` comes from the folder names."""
    return spark.read.schema(S.SILVER).parquet(silver_root).select(*S.SILVER_COLUMNS)


def read_if_written(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame:
    """A table of this library, or an empty one if no run has written it yet."""
    if path_exists(spark, root):
        return spark.read.schema(schema).parquet(root)
    return spark.createDataFrame([], schema)


def silver_job(spark: SparkSession, items: DataFrame | None, silver_root: str, rejects_path: str | None = None,
               years: Iterable[int] | None = None, array_files: DataFrame | None = None) -> DataFrame:
    """Builds silver from bronze item rows (and optionally array files) and writes it.

    ``items`` has (source_file, pos, id, snippet, statistics), or is None when
    only array files are given. Only the years
    produced are replaced; with ``years`` only those path years are read and
    written. The rejected files, with their reason, go to ``rejects_path``.
    Returns the written rows of the produced years.
    """
    parts = []
    if items is not None:
        parts.append(items.select("source_file", "pos", "id", "snippet", "statistics"))
    if array_files is not None:
        parts.append(SV.array_items(explode_array_files(array_files)))
    lines = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    silver = SV.to_silver(SV.usable_items(lines, "source_file", years))
    written = write_by_year(silver, silver_root)
    if rejects_path:
        write_table(FL.bronze_file_rejects(array_files, items), rejects_path)
    return read_silver(spark, silver_root).where(F.col("year").isin(written))


def silver_line_files_job(spark: SparkSession, line_files: DataFrame, silver_root: str, rejects_path: str) -> DataFrame:
    """Builds silver from whole JSON Lines files (path, content), whose lines carry no position.

    Lines that silver skips go to ``rejects_path`` with their text and the
    reason. Otherwise like ``silver_job``.
    """
    written = silver_job(spark, explode_line_files(line_files), silver_root)
    write_table(FL.rejected_lines(line_files), rejects_path)
    return written


def drop_removed_job(spark: SparkSession, silver: DataFrame, search_pages: DataFrame, detail_pages: DataFrame,
                     silver_root: str) -> DataFrame:
    """Writes ``silver`` without the videos that the source has removed, and returns the written rows.

    The table at ``silver_root`` is replaced as a whole, whatever the session's
    overwrite mode, so a year that loses all its rows is empty afterwards.
    ``silver`` must not be read from there.
    """
    kept = silver.join(B.removed_videos(search_pages, detail_pages), "video_id", "left_anti").select(*S.SILVER_COLUMNS)
    (kept.hint("rebalance", "year").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("year").parquet(silver_root))
    return read_silver(spark, silver_root)


def large_arrays_job(spark: SparkSession, pieces: DataFrame, silver_root: str, rejects_path: str, staging: str) -> DataFrame:
    """Builds silver from JSON array files that are too large for one task and landed in pieces.

    ``pieces`` has (piece_id, path, piece_no, text). The parsed items are
    written to the new folder ``staging`` first: whether a file counts is known
    only when all its items have been read. Otherwise like ``silver_job``.
    """
    parse_piece_items(piece_items(pieces)).write.parquet(staging)
    parsed = spark.read.parquet(staging)
    problems = large_file_problems(pieces, parsed)
    good = parsed.where("state = 'item'").join(problems.where("problem IS NULL"), "path", "left_semi")
    written = silver_job(spark, SV.array_items(good), silver_root)
    reason = F.coalesce(FL.path_reason(F.col("path")), F.col("problem"))
    write_table(problems.select("path", reason.alias("reason")).where("reason IS NOT NULL"), rejects_path)
    remove_own_folder(spark, staging)
    return written


def sync_versions_job(spark: SparkSession, versions: DataFrame, root: str) -> DataFrame:
    """Keeps silver in step with JSON array files that are added, overwritten and deleted; returns all of silver.

    ``versions`` has (version_id, path, written_at, content), one row for each
    write, with a null content where the file was deleted. It may hold all
    versions or only some new ones, in any order: ``<root>/files`` keeps each
    path's latest version by (written_at, version_id). Only the years of files
    with a newer version are read and rebuilt; ``<root>/rejects`` lists their
    files that give no rows. The record of files is written last, so a run that
    was interrupted is done again by the next one.
    """
    files, silver_root = f"{root}/files", f"{root}/silver"
    version = F.struct("written_at", "version_id")
    latest = versions.groupBy("path").agg(F.max(version).alias("version"))
    known = read_if_written(spark, files, "path string, written_at timestamp, version_id long, content string, year int")
    newer = (latest.join(known.select("path", version.alias("known")), "path", "left")
             .where("known IS NULL OR version > known")
             .select("path", "version.version_id", F.coalesce(year_from_path(F.col("path")), F.lit(0)).alias("year")))
    years = [r["year"] for r in newer.select("year").distinct().collect()]  # at most one for each four-digit number
    if years:
        staging = f"{root}/staging-{uuid.uuid4().hex}"
        changed = versions.select("version_id", "written_at", "content").join(newer, "version_id").dropDuplicates(["path"])
        kept = known.where(F.col("year").isin(years)).join(newer, "path", "left_anti")
        kept.unionByName(changed).write.parquet(staging)
        current = spark.read.parquet(staging)
        present = current.where("content IS NOT NULL")
        silver = SV.to_silver(SV.usable_items(SV.array_items(explode_array_files(present))))
        replace_years(silver, silver_root, years)
        rejects = present.select("year", "path", FL.array_file_reason(F.col("path"), F.col("content")).alias("reason"))
        replace_years(rejects.where("reason IS NOT NULL"), f"{root}/rejects", years)
        replace_years(current, files, years)
        remove_own_folder(spark, staging)
    return read_if_written(spark, silver_root, S.SILVER).select(*S.SILVER_COLUMNS)


def restore_files_job(spark: SparkSession, versions: DataFrame, root: str) -> DataFrame:
    """Lists files that lost their good content to ``<root>/lost`` and returns the list.

    The good contents go to ``<root>/restored`` (path, version_id, content), to
    be landed as the paths' new versions. Both folders are replaced.
    """
    write_table(lost_files(versions), f"{root}/lost")
    lost = spark.read.parquet(f"{root}/lost")
    good = lost.select(F.col("restored_version_id").alias("version_id"))
    write_table(versions.join(good, "version_id", "left_semi").select("path", "version_id", "content"), f"{root}/restored")
    return lost


def gold_job(spark: SparkSession, silver: DataFrame | str, gold_root: str) -> DataFrame:
    """Writes the five gold reports from silver rows, or a silver folder; returns music_trends as written.

    Silver is read once, for a (year, genre) aggregate from which four reports
    are derived. It also tells how many views a top video has at least, so for
    the fifth report only the parts of files are read that hold such videos.
    Every report replaces its folder.
    """
    engaged = G.with_engagement(read_silver(spark, silver) if isinstance(silver, str) else silver)
    measures = G.genre_measures(G.with_genre(engaged)).persist()  # one row for each year and genre
    publish(G.kpis_of_genres(measures), gold_root, "kpis")
    publish(measures.select(*S.TREND_COLUMNS), gold_root, "music_trends")
    publish(G.top_videos(engaged.where(G.views_of_top(measures))), gold_root, "top_videos")
    measures.unpersist()
    trends = spark.read.parquet(f"{gold_root}/music_trends")
    publish(G.top_genre_by_year(trends), gold_root, "top_genre_by_year")
    publish(G.genre_coverage(trends), gold_root, "genre_coverage")
    return spark.read.parquet(f"{gold_root}/music_trends")


def read_gold(spark: SparkSession, gold_root: str, report: str) -> DataFrame:
    return spark.read.parquet(f"{gold_root}/{report}")


def bronze_pages_job(spark: SparkSession, search_pages: DataFrame, detail_pages: DataFrame,
                     bronze_root: str, manifest_path: str) -> DataFrame:
    """Lands bronze items from the search and detail responses, one current run per year; returns all current rows.

    A year's folder is replaced only by a run that produced rows for it and
    started no earlier than the run it holds (ties by run id). So runs may be
    applied in any order, together or one by one. Every row carries its run and
    the run's start; the manifest lists both for each year.
    """
    runs = B.run_order(search_pages).select("run_id", F.unix_micros("started_at").alias("run_started"))
    rows = B.merge_runs(B.bronze_ingest_pages(search_pages, detail_pages), B.run_order(search_pages)).join(runs, "run_id")
    if path_exists(spark, bronze_root):
        held = read_bronze_written(spark, bronze_root).groupBy("year").agg(F.max(F.struct("run_started", "run_id")).alias("r"))
        current = spark.createDataFrame([(r["year"], *r["r"]) for r in held.collect()],  # one row for each year
                                        "year int, held_started long, held_run long")
        newer = F.struct("run_started", "run_id") >= F.struct("held_started", "held_run")
        rows = rows.join(F.broadcast(current), "year", "left").where(F.col("held_run").isNull() | newer)
    write_by_year(rows.select("year", "run_id", "run_started", "pos", *B.ITEM_COLUMNS), bronze_root, fmt="json",
                  compression="none")
    written = read_bronze_written(spark, bronze_root)
    write_table(written.select("year", "run_id", F.timestamp_micros("run_started").alias("started_at")).distinct(),
                manifest_path)
    return written


def bronze_catalog_job(spark: SparkSession, catalog: DataFrame, detail_pages: DataFrame, bronze_root: str,
                       years: Iterable[int] = B.DEFAULT_YEARS) -> DataFrame:
    """Lands the catalog's top candidates with their latest details as bronze, per year."""
    rows = B.bronze_ingest_catalog(B.top_candidates_per_year(B.filter_catalog(catalog, tuple(years))),
                                   B.explode_detail_pages(detail_pages, copies=True))
    out = rows.select("year", F.col("rank").cast("long").alias("pos"), *B.ITEM_COLUMNS)
    years = write_by_year(out, bronze_root, fmt="json", compression="none")
    return read_bronze_written(spark, bronze_root).where(F.col("year").isin(years))


def read_bronze_written(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Bronze JSON Lines written by the ingest jobs, with source_file and the folder year."""
    schema = T.StructType(list(S.BRONZE_RECORD.fields) + [
        T.StructField("run_id", T.LongType()), T.StructField("run_started", T.LongType()),
        T.StructField("year", T.IntegerType())])
    df = spark.read.schema(schema).json(bronze_root)
    return df.select(F.col("_metadata.file_path").alias("source_file"), "run_id", "run_started", "year", "pos",
                     "id", "snippet", "statistics")


def silver_from_bronze_rows(bronze: DataFrame) -> DataFrame:
    """Silver rows from written bronze rows: year from the row, order by position."""
    return SV.to_silver(bronze.select("year", "pos", "id", "snippet", "statistics"), order=("pos",))


def elt_job(spark: SparkSession, bronze: DataFrame, root: str) -> DataFrame:
    """Silver and gold from landed bronze rows, written below ``root``; returns the kpis report."""
    silver = silver_from_bronze_rows(bronze)
    years = write_by_year(silver, f"{root}/silver")
    gold_job(spark, read_silver(spark, f"{root}/silver").where(F.col("year").isin(years)), f"{root}/gold")
    return spark.read.parquet(f"{root}/gold/kpis")
