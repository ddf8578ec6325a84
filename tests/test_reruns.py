"""Jobs return what their own run wrote and leave older partitions in place."""

import pytest
from pyspark.sql import functions as F

from clipstat.functions.counts import coerce_count
from clipstat.functions.timestamps import parse_published_at
from clipstat.plans import job_plans as JP
from clipstat.sources.tables import shared_root


def test_merged_runs_of_other_inputs_do_not_mix(spark, tables):
    """Later runs replace earlier ones only within one input folder."""
    small = sorted(map(str, JP.bronze_merge_runs(spark, f"{tables}/sf0.001").collect()))
    assert len(small) < JP.bronze_merge_runs(spark, f"{tables}/sf0.1").count()
    assert sorted(map(str, JP.bronze_merge_runs(spark, f"{tables}/sf0.001/").collect())) == small


@pytest.mark.parametrize("job", ["bronze_ingest_pages", "bronze_ingest_catalog"])
def test_smaller_input_after_a_larger_one(spark, tables, job):
    plan = getattr(JP, job)
    small = sorted(map(str, plan(spark, f"{tables}/sf0.001").collect()))
    plan(spark, f"{tables}/sf0.1")
    count = spark.read.json(f"{shared_root(spark)}/clipstat/{job}/bronze").count()
    assert sorted(map(str, plan(spark, f"{tables}/sf0.001").collect())) == small
    assert spark.read.json(f"{shared_root(spark)}/clipstat/{job}/bronze").count() > len(small) or count == len(small)


@pytest.mark.parametrize("text", ["2017", "2017-01-13", "2017-01-13T10:00:00", "2017-01-13T10:00:00 Europe/Paris",
                                  " 2017-01-13T10:00:00Z", "2017-01-13T10:00:00Z\n", "12:30", "", "not a date"])
def test_other_text_is_no_publication_time(spark, text):
    assert spark.range(1).select(parse_published_at(F.lit(text))).first()[0] is None


@pytest.mark.parametrize("text, value", [("9007199254740993e0", 9007199254740993), ("12\n", 0), ("1.99e1", 19),
                                         ("-1.9e0", -1), ("1e30", 0), ("1e-3", 0), ("12.7", 12)])
def test_exact_counts(spark, text, value):
    assert spark.range(1).select(coerce_count(F.lit(text))).first()[0] == value


def test_replayed_batch_after_a_crash_keeps_older_rows(spark, scratch, monkeypatch):
    """The crash comes after a partition is deleted and before its replacement is in place."""
    from clipstat.streaming import tables as ST

    def merge(rows, batch):
        updates = spark.createDataFrame(rows, "year int, id string, pos long, title string")
        ST.merge_by_year(spark, updates, f"{scratch}/table", f"{scratch}/staging", batch, ["year", "id"], ["pos"], ["title"],
                         buckets=1)

    def crash(df, root, keys):
        ST.remove_own_folder(spark, f"{root}/year=2015/bucket=0")
        raise RuntimeError("lost driver")

    merge([(2015, "old", 0, "a"), (2016, "other", 0, "b")], 0)
    with monkeypatch.context() as patch:
        patch.setattr(ST, "write_partitions", crash)
        with pytest.raises(RuntimeError):
            merge([(2015, "new", 1, "c")], 1)
    merge([(2015, "new", 1, "c")], 1)
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/table").collect()) == ["new", "old", "other"]


def test_a_late_row_rewrites_its_bucket_only(spark, scratch):
    from clipstat.streaming.tables import merge_by_year

    def merge(ids, batch):
        updates = spark.createDataFrame([(2015, i, batch, "t") for i in ids], "year int, id string, pos long, title string")
        merge_by_year(spark, updates, f"{scratch}/table", f"{scratch}/staging", batch, ["year", "id"], ["pos"], ["title"])
        rows = spark.read.parquet(f"{scratch}/table").select("*", F.col("_metadata.file_name").alias("file")).collect()
        return {r.id for r in rows}, {r.bucket: r.file for r in rows}, {r.id: r.bucket for r in rows}

    ids = {str(i) for i in range(60)}
    first, before, _ = merge(ids, 0)
    second, after, buckets = merge(["late"], 1)
    assert (first, second) == (ids, ids | {"late"}) and len(before) > 4
    assert {b for b in after if after[b] != before.get(b)} == {buckets["late"]}


def test_single_reports_replace_their_folder(spark, tables):
    for folder in ("sf0.01", "sf0.001"):
        for name, job in (("kpis", JP.kpis_report), ("top_videos", JP.top_videos_report), ("genre_coverage", JP.genre_coverage_report)):
            rows = sorted(map(str, job(spark, f"{tables}/{folder}").collect()))
            back = spark.read.parquet(f"{shared_root(spark)}/clipstat/reports/{name}")
            plan = getattr(JP.GP, name)(spark, f"{tables}/{folder}")
            assert sorted(map(str, back.collect())) == rows and len(rows) == plan.count()
