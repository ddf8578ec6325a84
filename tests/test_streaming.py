"""Streaming jobs: late winners replace stored rows, restarts resume, results equal batch.

All landed rows and responses here are made up for the tests.
"""

import datetime as dt
import json
import os

from clipstat import schemas as S
from clipstat.operators import bronze as B
from clipstat.operators import gold as G
from clipstat.operators.silver import silver_from_lines
from clipstat.streaming import jobs as SJ
from helpers import item


def _land(spark, rows, landing):
    data = [(f, p, dt.datetime(2020, 1, 1), *it) for f, p, it in rows]
    spark.createDataFrame(data, S.BRONZE_LINE).coalesce(1).write.mode("append").parquet(landing)


def _sorted(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_silver_stream_upserts_and_resumes(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    early = [("b/year=2015/p2.json", 0, item("a", "from p2", None, "5")),
             ("b/year=2015/p2.json", 1, item("b", "only b", ["pop rock"], "7")),
             ("misc/p.json", 0, item("m", "undated", None, "1"))]
    late = [("b/year=2015/p1.json", 4, item("a", "from p1", None, "9")),       # smaller path: replaces p2's row
            ("b/year=2015/p2.json", 1, item("b", "only b", ["pop rock"], "7")),  # a repeated landing
            ("b/year=2016/p1.json", 0, item("c", "new year", None, "0", "3"))]
    _land(spark, early, landing)
    SJ.silver_stream_lines(spark, landing, out)
    _land(spark, late, landing)
    SJ.silver_stream_lines(spark, landing, out)          # restart from the checkpoint
    SJ.silver_stream_lines(spark, landing, out)          # nothing new: no change
    streamed = spark.read.parquet(os.path.join(out, "silver"))
    from helpers import lines_df
    batch = silver_from_lines(lines_df(spark, early + late))
    cols = ["year", "video_id", "title", "view_count", "like_count", "snippet_tags"]
    assert _sorted(streamed, cols) == _sorted(batch, cols)
    assert _sorted(streamed, ["video_id", "title"]) == [("a", "from p1"), ("b", "only b"), ("c", "new year")]
    kpis = _sorted(spark.read.parquet(os.path.join(out, "kpis")), ["year", "total_videos", "total_views"])
    assert kpis == [(2015, 2, 16), (2016, 1, 0)]
    want = _sorted(G.kpis(G.with_engagement(batch)), ["year", "total_videos", "total_views", "avg_engagement"])
    got = _sorted(spark.read.parquet(os.path.join(out, "kpis")),
                  ["year", "total_videos", "total_views", "avg_engagement"])
    assert got == want
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    assert [r.source_file for r in quarantined.collect()] == ["misc/p.json"]


def _detail_rows(spark, rows):
    data = []
    for rid, year, fetched, status, items in rows:
        body = json.dumps({"items": [{"id": i, "statistics": {"viewCount": v}} for i, v in items]})
        data.append((rid, 1, year, 0, status, dt.datetime(2020, 1, 1) + dt.timedelta(hours=fetched), body))
    return spark.createDataFrame(data, S.LANDED_DETAIL)


def test_detail_latest_stream_equals_batch(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    first = [(1, 2015, 5, 200, [("x", "5"), ("y", "1")]), (2, 2015, 1, 200, [("x", "1")])]
    second = [(3, 2015, 3, 200, [("x", "3")]), (4, 2015, 9, 500, [("x", "99")]), (1, 2015, 5, 200, [("x", "5"), ("y", "1")])]
    _detail_rows(spark, first).coalesce(1).write.mode("append").parquet(landing)
    SJ.detail_latest_stream(spark, landing, out)
    _detail_rows(spark, second).coalesce(1).write.mode("append").parquet(landing)
    SJ.detail_latest_stream(spark, landing, out)
    got = _sorted(spark.read.parquet(os.path.join(out, "latest")), ["year", "id", "response_id"])
    batch = B.latest_details(B.explode_detail_pages(_detail_rows(spark, first + second)))
    assert got == _sorted(batch, ["year", "id", "response_id"]) == [(2015, "x", 1), (2015, "y", 1)]


def test_search_hits_stream_drops_late_copies(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    body = json.dumps({"items": [{"id": {"kind": "k", "videoId": "v1"}}, {"id": {"kind": "k", "videoId": "v2"}}]})
    row = (7, 1, 2015, 0, 200, dt.datetime(2020, 1, 1), body)
    bad = (8, 1, 2015, 1, 503, dt.datetime(2020, 1, 2), "{}")
    spark.createDataFrame([row, bad], S.LANDED_SEARCH).coalesce(1).write.mode("append").parquet(landing)
    SJ.search_hits_stream(spark, landing, out)
    spark.createDataFrame([row], S.LANDED_SEARCH).coalesce(1).write.mode("append").parquet(landing)
    SJ.search_hits_stream(spark, landing, out)
    hits = _sorted(spark.read.parquet(os.path.join(out, "hits")), ["response_id", "pos", "video_id"])
    assert hits == [(7, 0, "v1"), (7, 1, "v2")]
    assert [r.reason for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()] == ["http_error"]


def _batches(out):
    """How many micro-batches a job has committed."""
    return len([f for f in os.listdir(os.path.join(out, "_checkpoint", "commits")) if f.isdigit()])


def test_lines_landed_together_are_merged_once(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for i in range(3):
        _land(spark, [(f"b/year=2015/p{i}.json", 0, item("a", f"from p{i}", None, "5"))], landing)
    SJ.silver_stream_lines(spark, landing, out)
    assert _batches(out) == 1
    assert _sorted(spark.read.parquet(os.path.join(out, "silver")), ["video_id", "title"]) == [("a", "from p0")]


def test_landed_fields_that_silver_drops_are_not_read(spark, scratch, monkeypatch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    rows = [("b/year=2015/p1.json", 0, item("a", "one", ["punk", None], "5")), ("b/year=2015/p1.json", 1, ("b", None, None)),
            ("b/year=2015/p1.json", 2, (None, None, None)), ("b/year=2015/p1.json", 3, item(None, "no id", [], "7")),
            ("misc/p.json", 0, ("m", None, None)), ("misc/p.json", 0, ("m", None, None))]
    _land(spark, rows, landing)
    fields, quarantined = [], SJ.FL.quarantined_lines
    monkeypatch.setattr(SJ.FL, "quarantined_lines", lambda df: fields.append(df.schema["snippet"].dataType.names) or quarantined(df))
    SJ.silver_stream_lines(spark, landing, out)
    assert fields == [["title", "channelTitle", "tags"]]
    from helpers import lines_df
    batch = silver_from_lines(lines_df(spark, rows))
    assert _sorted(spark.read.parquet(os.path.join(out, "silver")), batch.columns) == _sorted(batch, batch.columns)
    assert _sorted(spark.read.parquet(os.path.join(out, "quarantine")), ["id", "reason"]) == [("m", "no_year")] * 2


def test_stored_genres_are_not_worked_out_again(spark, scratch, monkeypatch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _land(spark, [("b/year=2015/p1.json", 0, item("a", "one", ["punk"], "5"))], landing)
    SJ.silver_stream_lines(spark, landing, out, reports=False)      # stored without a genre
    _land(spark, [("b/year=2015/p1.json", 1, item("b", "two", ["salsa"], "7"))], landing)
    SJ.silver_stream_lines(spark, landing, out)
    trends = os.path.join(out, "music_trends")
    assert _sorted(spark.read.parquet(trends), ["genre", "videos"]) == [("rock", 1), ("salsa", 1)]
    assert ("b", "salsa") in _sorted(spark.read.parquet(os.path.join(out, "silver")), ["video_id", "genre"])
    # Rows that arrive from now on get another label; the stored one stays.
    with_genre = G.with_genre
    monkeypatch.setattr(G, "with_genre", lambda df: with_genre(df, rules=[("new", ".")]))
    _land(spark, [("b/year=2015/p1.json", 2, item("c", "three", ["salsa"], "9"))], landing)
    SJ.silver_stream_lines(spark, landing, out)
    assert ("salsa", 1) in _sorted(spark.read.parquet(trends), ["genre", "videos"])


def test_stored_rows_are_searched_only_if_some_lack_a_genre(spark, scratch, monkeypatch):
    calls, with_genre = [], G.with_genre
    monkeypatch.setattr(G, "with_genre", lambda df: calls.append(1) or with_genre(df))
    for reports_at_first, classified in ((True, [1, 2]), (False, [0, 2])):
        landing, out = (os.path.join(scratch, f"{name}-{reports_at_first}") for name in ("landing", "out"))
        calls.clear()
        seen = []
        for pos, (name, tags) in enumerate([("a", ["punk"]), ("b", ["salsa"])]):
            _land(spark, [("b/year=2015/p1.json", pos, item(name, name, tags, "5"))], landing)
            SJ.silver_stream_lines(spark, landing, out, reports=reports_at_first or pos > 0)
            seen.append(len(calls))
        assert seen == classified
        assert _sorted(spark.read.parquet(os.path.join(out, "kpis")), ["year", "total_videos", "total_views"]) == [(2015, 2, 10)]
        assert _sorted(spark.read.parquet(os.path.join(out, "music_trends")), ["genre", "videos"]) == [("rock", 1), ("salsa", 1)]


def test_reports_wait_for_the_first_usable_row(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _land(spark, [("misc/p.json", 0, item("m", "undated", None, "1"))], landing)
    SJ.silver_stream_lines(spark, landing, out)
    _land(spark, [("b/year=2015/p1.json", 0, item("a", "dated", None, "5"))], landing)
    SJ.silver_stream_lines(spark, landing, out)
    assert _sorted(spark.read.parquet(os.path.join(out, "kpis")), ["year", "total_views"]) == [(2015, 5)]


def test_search_responses_landed_together_are_one_batch(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    body = json.dumps({"items": [{"id": {"kind": "k", "videoId": "v1"}}]})
    for rid in (1, 2, 1):
        row = (rid, 1, 2015, 0, 200, dt.datetime(2020, 1, 1), body)
        spark.createDataFrame([row], S.LANDED_SEARCH).coalesce(1).write.mode("append").parquet(landing)
    SJ.search_hits_stream(spark, landing, out)
    assert _batches(out) == 1
    assert _sorted(spark.read.parquet(os.path.join(out, "hits")), ["response_id", "video_id"]) == [(1, "v1"), (2, "v1")]


def test_array_files_landed_together_are_merged_once(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for i, content in enumerate(['[{"id": "a"}]', '[{"id": "b"}, {"id": "a"}]', "[{"]):
        row = (f"b/year=2015/f{i}.json", dt.datetime(2020, 1, 1), len(content), content)
        files = spark.createDataFrame([row], "path string, modified_at timestamp, length bigint, content string")
        files.select(*[f.name for f in S.BRONZE_FILE]).coalesce(1).write.mode("append").parquet(landing)
    SJ.silver_stream_array(spark, landing, out)
    assert _batches(out) == 1
    assert _sorted(spark.read.parquet(os.path.join(out, "silver")), ["video_id"]) == [("a",), ("b",)]
    assert [r.reason for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()] == ["invalid_json"]


def test_failures_landed_together_are_one_batch(spark, scratch):
    search, detail, out = (os.path.join(scratch, n) for n in ("search", "detail", "out"))
    for rid in (1, 2, 1):
        row = (rid, 1, 2015, 0, 503, dt.datetime(2020, 1, 1), "{}")
        spark.createDataFrame([row], S.LANDED_SEARCH).coalesce(1).write.mode("append").parquet(search)
        _detail_rows(spark, [(rid, 2015, 1, 500, [])]).coalesce(1).write.mode("append").parquet(detail)
    SJ.failed_responses_stream(spark, search, detail, out)
    assert _batches(out) == 1
    want = [("detail", 1), ("detail", 2), ("search", 1), ("search", 2)]
    assert _sorted(spark.read.parquet(os.path.join(out, "quarantine")), ["source", "response_id"]) == want


def test_details_landed_together_are_merged_once(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for rid, fetched in ((1, 5), (2, 9), (3, 7)):
        _detail_rows(spark, [(rid, 2015, fetched, 200, [("x", "1")])]).coalesce(1).write.mode("append").parquet(landing)
    SJ.detail_latest_stream(spark, landing, out)
    assert _batches(out) == 1
    assert _sorted(spark.read.parquet(os.path.join(out, "latest")), ["id", "response_id"]) == [("x", 2)]
