"""Physical plan shape: native expressions only, early top-N limits, pushed filters, broadcasts."""

import os

from clipstat.plans import bronze_plans as BP
from clipstat.plans import gold_plans as GP
from clipstat.plans import silver_plans as SP


def _plan(df):
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_no_python_evaluation_in_report_plans(spark, tables):
    folder = os.path.join(tables, "sf0.001")
    for df in (GP.music_trends(spark, folder), GP.top_videos(spark, folder), SP.silver_wide(spark, folder),
               BP.bronze_ingest_pages_rows(spark, folder)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_n_limits_rows_before_the_shuffle(spark, tables):
    folder = os.path.join(tables, "sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(GP.top_videos(spark, folder))
        candidates = _plan(BP.top_candidates_per_year(spark, folder))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "WindowGroupLimit" in candidates


def test_catalog_filter_reaches_the_scan(spark, tables):
    plan = _plan(BP.filter_catalog(spark, os.path.join(tables, "sf0.001")))
    assert "PushedFilters: [IsNotNull(kind), IsNotNull(category_id), IsNotNull(published_at), EqualTo(kind,video)" \
        in plan
    assert "GreaterThanOrEqual(published_at" in plan and "LessThan(published_at" in plan


def test_candidate_ids_are_broadcast(spark, tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(BP.bronze_ingest_catalog_rows(spark, os.path.join(tables, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in plan


def test_response_bodies_are_not_shuffled(spark, tables):
    folder = os.path.join(tables, "sf0.001")
    for query in (BP.bronze_ingest_pages_rows, BP.explode_detail_pages, BP.failed_responses, BP.ingest_audit):
        details = _plan(query(spark, folder)).split("\n\n")
        moved = [d for d in details if ") Exchange" in d or ") Sort" in d]
        assert moved and not [d for d in moved if "body#" in d]


def test_text_is_cleaned_once_per_row(spark, tables):
    plan = _optimized(GP.music_trends(spark, os.path.join(tables, "sf0.001")))
    assert plan.count("translate(") == 1


def test_silver_dedup_is_partial_before_the_shuffle(spark, tables):
    plan = _plan(SP.silver_lines(spark, os.path.join(tables, "sf0.001")))
    assert "partial_min" in plan
