"""Silver in step with files that are written, overwritten and deleted. Files are made up for the test."""

import datetime as dt
import itertools

import pytest

from clipstat.plans import jobs as J

VERSIONS = "version_id long, path string, written_at timestamp, content string"
A, B, C, D = (f"b/year={y}/{n}.json" for y, n in ((2015, "a"), (2015, "b"), (2016, "c"), (2017, "d")))


def version(number, path, day, *ids, content=None):
    items = ",".join(f'{{"id":"{i}","statistics":{{"viewCount":{number}}}}}' for i in ids)
    return number, path, dt.datetime(2020, 1, day), content or f"[{items}]"


RUNS = [
    [version(1, A, 1, "x", "y"), version(2, B, 1, "x", "z"), version(3, C, 1, "x"), version(4, D, 1, "w")],
    [version(5, A, 2, "y"), (6, C, dt.datetime(2020, 1, 2), None), version(7, "misc/m.json", 2, "m")],
    [version(8, D, 3, content='[{"id":"w"}'), version(9, B, 3, "z", "v"), version(10, B, 3, "z")],
]
#: Silver after each run, as (year, id, views).
STATES = [{(2015, "x", 1), (2015, "y", 1), (2015, "z", 2), (2016, "x", 3), (2017, "w", 4)},
          {(2015, "x", 2), (2015, "y", 5), (2015, "z", 2), (2017, "w", 4)},
          {(2015, "y", 5), (2015, "z", 10)}]


def rows(silver):
    return {(r["year"], r["video_id"], r["view_count"]) for r in silver.collect()}


def sync(spark, versions, root):
    return rows(J.sync_versions_job(spark, spark.createDataFrame(versions, VERSIONS), root))


def test_each_run_brings_silver_up_to_date(spark, scratch):
    assert [sync(spark, run, scratch) for run in RUNS] == STATES
    assert {(r["path"], r["reason"]) for r in spark.read.parquet(f"{scratch}/rejects").collect()} == {
        ("misc/m.json", "no_year"), (D, "invalid_json")}


@pytest.mark.parametrize("order", [p for p in itertools.permutations(range(3)) if p != (0, 1, 2)])
def test_runs_may_come_in_any_order(spark, scratch, order):
    for k in order:
        last = sync(spark, RUNS[k], scratch)
    assert last == STATES[-1]


def test_a_run_without_new_versions_writes_nothing(spark, scratch):
    def changed():
        folder = spark._jvm.org.apache.hadoop.fs.Path(f"{scratch}/silver/year=2015")
        return sorted(f.getModificationTime() for f in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder))

    everything = [v for run in RUNS for v in run]
    assert sync(spark, everything, scratch) == STATES[-1]
    before = changed()
    assert sync(spark, everything, scratch) == STATES[-1] == sync(spark, RUNS[0], scratch)
    assert sync(spark, [version(11, C, 9, "new")], scratch) == STATES[-1] | {(2016, "new", 11)}
    assert changed() == before


def test_an_interrupted_run_is_done_again(spark, scratch, monkeypatch):
    replace, calls = J.replace_years, []

    def stop_at_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")
        replace(*args)

    sync(spark, RUNS[0], scratch)
    monkeypatch.setattr(J, "replace_years", stop_at_second)
    with pytest.raises(RuntimeError):
        sync(spark, RUNS[1], scratch)
    monkeypatch.setattr(J, "replace_years", replace)
    assert sync(spark, RUNS[1], scratch) == STATES[1]


def test_no_versions(spark, scratch):
    assert sync(spark, [], scratch) == set()
