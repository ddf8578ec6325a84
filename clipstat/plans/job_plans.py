"""The layer jobs as runnable plans: each writes below the session's shared folder.

Every plan owns one folder, ``<spark.checkpoint.dir>/clipstat/<plan>``, and
replaces the partitions that a run produces; older ones stay. A plan returns
only the rows of the partitions that its own run wrote.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstat.operators import bronze as B
from clipstat.operators import silver as SV
from clipstat.operators.catalog import refresh_catalog
from clipstat.plans import gold_plans as GP
from clipstat.plans import jobs as J
from clipstat.plans.silver_plans import silver_lines
from clipstat.sources.sinks import write_partitions
from clipstat.sources.tables import read_table, shared_root


def plan_root(spark: SparkSession, name: str) -> str:
    return f"{shared_root(spark)}/clipstat/{name}"


def input_root(spark: SparkSession, name: str, folder: str) -> str:
    """Where a plan whose runs build on earlier ones keeps its tables: apart for each input folder."""
    return f"{plan_root(spark, name)}/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def silver_job_lines(spark: SparkSession, folder: str) -> DataFrame:
    root = plan_root(spark, "silver_job_lines")
    return J.silver_job(spark, read_table(spark, folder, "bronze_items"), f"{root}/silver", f"{root}/rejects")


def silver_job_array(spark: SparkSession, folder: str) -> DataFrame:
    root = plan_root(spark, "silver_job_array")
    return J.silver_job(spark, None, f"{root}/silver", f"{root}/rejects",
                        array_files=read_table(spark, folder, "bronze_files"))


def silver_job_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """Silver from raw JSON Lines files, in file order; malformed lines go to quarantine."""
    root = plan_root(spark, "silver_job_line_files")
    return J.silver_line_files_job(spark, read_table(spark, folder, "bronze_line_files"), f"{root}/silver",
                                   f"{root}/rejects")


def silver_drop_removed_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Silver without the videos that complete runs asked for and no longer got."""
    root = plan_root(spark, "silver_drop_removed_videos")
    return J.drop_removed_job(spark, silver_lines(spark, folder), read_table(spark, folder, "search_pages"),
                              read_table(spark, folder, "detail_pages"), f"{root}/silver")


def silver_job_large_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Silver from JSON array files that are larger than a task's memory and landed in pieces."""
    root = plan_root(spark, "silver_job_large_arrays")
    return J.large_arrays_job(spark, read_table(spark, folder, "bronze_file_pieces"), f"{root}/silver", f"{root}/rejects",
                              f"{root}/staging-{uuid.uuid4().hex}")


def silver_sync_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Silver as the current versions of the bronze files give it; only years with changed files are rebuilt."""
    return J.sync_versions_job(spark, read_table(spark, folder, "bronze_file_versions"),
                               input_root(spark, "silver_sync_versions", folder))


def silver_job_both_layouts(spark: SparkSession, folder: str) -> DataFrame:
    root = plan_root(spark, "silver_job_both_layouts")
    return J.silver_job(spark, read_table(spark, folder, "bronze_items"), f"{root}/silver", f"{root}/rejects",
                        array_files=read_table(spark, folder, "bronze_files"))


def silver_refresh_years(spark: SparkSession, folder: str, years: Iterable[int] = B.DEFAULT_YEARS,
                         silver_root: str | None = None) -> DataFrame:
    """Rebuilds only the silver partitions of ``years``; other years stay as they are.

    Years asked for that have no bronze rows replace nothing; they are listed
    in ``years_without_input`` beside the silver folder.
    """
    base = plan_root(spark, "silver_refresh_years")
    root = silver_root or f"{base}/silver"
    items = read_table(spark, folder, "bronze_items")
    written = J.silver_job(spark, items, root, None, years=years)
    asked = spark.createDataFrame([(int(y),) for y in years], "year int")
    produced = SV.usable_items(items, "source_file", years).select("year").distinct()
    J.write_table(asked.join(produced, "year", "left_anti"), f"{base}/years_without_input")
    return written


def gold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver from the lines layout, then the five gold reports; returns music_trends."""
    root = plan_root(spark, "gold_job")
    silver = J.silver_job(spark, read_table(spark, folder, "bronze_items"), f"{root}/silver", None)
    return J.gold_job(spark, silver, f"{root}/gold")


def gold_job_array(spark: SparkSession, folder: str) -> DataFrame:
    """Silver from the array layout, then the five gold reports; returns top_genre_by_year."""
    root = plan_root(spark, "gold_job_array")
    files = read_table(spark, folder, "bronze_files")
    silver = J.silver_job(spark, None, f"{root}/silver", None, array_files=files)
    J.gold_job(spark, silver, f"{root}/gold")
    return J.read_gold(spark, f"{root}/gold", "top_genre_by_year")


def bronze_ingest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Lands every run's bronze rows below ``run_id=R/year=Y``; returns the written rows.

    Dynamic partition overwrite replaces only the (run, year) folders that
    produced rows, so a failed or empty year leaves earlier content in place.
    """
    root = plan_root(spark, "bronze_ingest_pages")
    rows = B.bronze_ingest_pages(read_table(spark, folder, "search_pages"), read_table(spark, folder, "detail_pages"))
    written = write_partitions(rows, f"{root}/bronze", ["run_id", "year"], "json", "none")
    landed = J.read_bronze_written(spark, f"{root}/bronze").select("run_id", "year", "pos", *B.ITEM_COLUMNS)
    produced = spark.createDataFrame([(r["run_id"], r["year"]) for r in written], "run_id long, year int")
    return landed.join(F.broadcast(produced), ["run_id", "year"], "left_semi")


def bronze_merge_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One current bronze folder per year from the latest producing run, plus the run manifest."""
    root = input_root(spark, "bronze_merge_runs", folder)
    back = J.bronze_pages_job(spark, read_table(spark, folder, "search_pages"),
                              read_table(spark, folder, "detail_pages"), f"{root}/bronze", f"{root}/manifest")
    return back.select("run_id", "year", "pos", *B.ITEM_COLUMNS)


def bronze_ingest_catalog(spark: SparkSession, folder: str) -> DataFrame:
    root = plan_root(spark, "bronze_ingest_catalog")
    back = J.bronze_catalog_job(spark, read_table(spark, folder, "video_catalog"),
                                read_table(spark, folder, "detail_pages"), f"{root}/bronze")
    return back.select("year", back["pos"].cast("int").alias("rank"), *B.ITEM_COLUMNS)


def catalog_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The video catalog with the latest lookup answers, from which the next ingest picks its candidates."""
    path = f"{plan_root(spark, 'catalog_refresh')}/video_catalog"
    J.write_table(refresh_catalog(read_table(spark, folder, "video_catalog"), read_table(spark, folder, "detail_pages")), path)
    return spark.read.parquet(path)


def bronze_restore_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Files that an empty or broken upload overwrote; their last good content is written back under their paths."""
    return J.restore_files_job(spark, read_table(spark, folder, "bronze_file_versions"),
                               plan_root(spark, "bronze_restore_versions"))


def elt_pages_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    root = input_root(spark, "elt_pages_to_gold", folder)
    bronze = J.bronze_pages_job(spark, read_table(spark, folder, "search_pages"),
                                read_table(spark, folder, "detail_pages"), f"{root}/bronze", f"{root}/manifest")
    return J.elt_job(spark, bronze, root)


def elt_catalog_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    root = plan_root(spark, "elt_catalog_to_gold")
    bronze = J.bronze_catalog_job(spark, read_table(spark, folder, "video_catalog"),
                                  read_table(spark, folder, "detail_pages"), f"{root}/bronze")
    J.elt_job(spark, bronze, root)
    return J.read_gold(spark, f"{root}/gold", "genre_coverage")


def _published(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    """Writes a report to its own unpartitioned folder, replacing the last one, and returns it as written."""
    root = plan_root(spark, "reports")
    J.publish(report, root, name)
    return J.read_gold(spark, root, name)


def kpis_report(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, "kpis", GP.kpis(spark, folder))


def top_videos_report(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, "top_videos", GP.top_videos(spark, folder))


def music_trends_report(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, "music_trends", GP.music_trends(spark, folder))


def top_genre_report(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, "top_genre_by_year", GP.top_genre_by_year(spark, folder))


def genre_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, "genre_coverage", GP.genre_coverage(spark, folder))
