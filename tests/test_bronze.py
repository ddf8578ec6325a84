"""Bronze ingest from landed responses and from the catalog, on small made-up responses."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from clipstat.operators import bronze as B
from clipstat.operators import files as FL
from clipstat.plans import jobs as J
from clipstat.sources.bronze import explode_array_files, explode_line_files, malformed_lines, read_bronze_lines

T0 = dt.datetime(2020, 1, 1)


def _search(spark, rows):
    """(response_id, run_id, year, page_no, status, hits, has_next) -> search_pages rows.

    hits: list of video ids (None stands for a playlist hit); a string body is used as is.
    """
    data = []
    for rid, run, year, page, status, hits, nxt in rows:
        if isinstance(hits, str):
            body = hits
        else:
            items = [{"id": {"kind": "api#video", "videoId": h}} if h else
                     {"id": {"kind": "api#playlist", "playlistId": "PL"}} for h in hits]
            doc = {"items": items}
            if nxt:
                doc["nextPageToken"] = "tok"
            body = json.dumps(doc)
        data.append((rid, run, year, page, status, T0 + dt.timedelta(minutes=rid), body))
    return spark.createDataFrame(data, "response_id long, run_id long, year int, page_no int, status int, "
                                       "fetched_at timestamp, body string")


def _detail(spark, rows):
    """(response_id, run_id, year, batch_no, status, [(id, views)]) -> detail_pages rows."""
    data = []
    for rid, run, year, batch, status, items in rows:
        body = json.dumps({"items": [{"id": i, "snippet": {"title": i, "tags": "solo"},
                                      "statistics": {"viewCount": v}} for i, v in items]})
        data.append((rid, run, year, batch, status, T0 + dt.timedelta(hours=rid), body))
    return spark.createDataFrame(data, "response_id long, run_id long, year int, batch_no int, status int, "
                                       "fetched_at timestamp, body string")


def test_cap_applies_before_the_id_filter(spark):
    search = _search(spark, [(1, 1, 2015, 0, 200, ["x", None], True), (2, 1, 2015, 1, 200, ["y", "z"], False)])
    capped = B.cap_search_hits(B.explode_search_pages(search), cap=3)
    assert [r.video_id for r in B.extract_video_ids(capped).orderBy("rank").collect()] == ["x", "y"]


def test_keep_last_details_and_audit(spark):
    search = _search(spark, [(1, 1, 2015, 0, 200, ["x", "x", "y"], False)])
    detail = _detail(spark, [(10, 1, 2015, 0, 200, [("x", "1"), ("x", "2"), ("w", "9")]),
                             (10, 1, 2015, 0, 200, [("x", "1"), ("x", "2"), ("w", "9")])])   # landed twice
    landed = B.bronze_ingest_pages(search, detail).collect()
    assert [(r.id, r.pos, r.statistics.viewCount, r.snippet.tags) for r in landed] == [("x", 0, "2", ["solo"])]
    audit = B.ingest_audit(search, detail).first()
    assert (audit.requested, audit.distinct_requested, audit.returned, audit.landed, audit.search_failed) == \
        (3, 2, 1, 1, False)
    missing = B.missing_detail_ids(B.extract_video_ids(B.cap_search_hits(B.explode_search_pages(search))),
                                   B.explode_detail_pages(detail)).collect()
    assert [(r.video_id, r.requests) for r in missing] == [("y", 1)]


def test_failed_pages(spark):
    # Made-up failures for the test: an HTTP error, a truncated body and a body without items.
    search = _search(spark, [
        (1, 1, 2015, 0, 200, ["a"], True), (2, 1, 2015, 1, 403, '{"error": {}}', True),
        (3, 1, 2016, 0, 200, ["b", "c"], False),
        (4, 1, 2017, 0, 200, '{"items": [', False), (5, 1, 2018, 0, 200, '{"kind": "x"}', False)])
    detail = _detail(spark, [(10, 1, 2015, 0, 200, [("a", "1")]), (11, 1, 2016, 0, 500, [("b", "1")]),
                             (12, 1, 2016, 1, 200, [("c", "3")])])
    landed = {(r.year, r.id) for r in B.bronze_ingest_pages(search, detail).collect()}
    assert landed == {(2016, "c")}
    reasons = {(r.source, r.response_id): r.reason for r in B.failed_responses(search, detail).collect()}
    assert reasons == {("search", 2): "http_error", ("search", 4): "invalid_json", ("search", 5): "no_items",
                       ("detail", 11): "http_error"}
    replay = {r.year: (r.pages, r.hits, r.outcome) for r in B.search_request_replay(search).collect()}
    assert replay == {2015: (2, 1, "failed"), 2016: (1, 2, "last_page"), 2017: (1, 0, "failed"),
                      2018: (1, 0, "last_page")}


def test_only_whole_json_bodies_count(spark):
    # Made-up bodies for the test: text after the JSON value, a list, and nothing at all.
    bodies = ['{"items": []} junk', '{"items": []}] junk', '{"items": []},{"items": []}', "[]", "", ' {"items": []}\n',
              '{"items": []},{"items": []}]', '{"items": []},{"items": []}] rest', "{'items': []}", '{"items": [], "a": "\t"}',
              '{"items": [NaN]}']
    search = _search(spark, [(i, 1, 2015, i, 200, b, False) for i, b in enumerate(bodies)])
    reasons = {r.response_id: r.reason for r in B.failed_responses(search, None).collect()}
    assert reasons == {i: "no_items" if i == 3 else "invalid_json" for i in range(len(bodies)) if i != 5}


@pytest.mark.parametrize("text", ['{"id":"a"},{"id":"b"}]', '{"id":"a"},{"id":"b"}] rest', "{'id':'a'}", '{"id":"a\tb"}'])
def test_files_and_lines_that_are_not_json_give_no_items(spark, scratch, text):
    files = spark.createDataFrame([("b/year=2015/a.json", text)], "path string, content string")
    assert explode_array_files(files).count() == explode_line_files(files).count() == 0
    assert [r.reason for r in FL.bronze_file_rejects(files, None).collect()] == ["invalid_json"]
    assert [(r.reason, r.line) for r in FL.rejected_lines(files).collect()] == [("invalid_json", text)]
    with open(f"{scratch}/a.json", "w") as f:
        f.write(text + '\n{"id":"good"}\n')
    assert [r.id for r in read_bronze_lines(spark, scratch).collect()] == ["good"]
    assert [r.line for r in malformed_lines(spark, scratch).collect()] == [text]


def test_runs_are_merged_in_any_order(spark, scratch):
    """Run 2 is the later one, but has nothing for 2016; run 3 failed."""
    search = _search(spark, [(1, 1, 2015, 0, 200, ["a"], False), (2, 1, 2016, 0, 200, ["b"], False),
                             (3, 2, 2015, 0, 200, ["c"], False), (4, 3, 2015, 0, 500, "", False)])
    detail = _detail(spark, [(10, 1, 2015, 0, 200, [("a", "1")]), (11, 1, 2016, 0, 200, [("b", "1")]),
                             (12, 2, 2015, 0, 200, [("c", "2")])])

    def apply(name, *batches):
        for runs in batches:
            rows = J.bronze_pages_job(spark, search.where(F.col("run_id").isin(runs)), detail.where(F.col("run_id").isin(runs)),
                                      f"{scratch}/{name}/bronze", f"{scratch}/{name}/manifest")
        return (sorted((r.year, r.run_id, r.id, r.statistics.viewCount) for r in rows.collect()),
                sorted((r.year, r.run_id, r.started_at) for r in spark.read.parquet(f"{scratch}/{name}/manifest").collect()))

    once = apply("once", [1, 2, 3])
    assert once[0] == [(2015, 2, "c", "2"), (2016, 1, "b", "1")]
    assert apply("forth", [1], [2], [3]) == apply("back", [3], [2], [1]) == apply("again", [1, 2], [2], [1, 3]) == once


def test_counts_keep_their_spelling(spark):
    body = ('{"items": [{"id": "a", "snippet": {"title": "\\"viewCount\\": 1.50"}, '
            '"statistics": {"viewCount": 12.70, "likeCount":1e3 , "commentCount": "7.0"}}]}')
    pages = _detail(spark, [(1, 1, 2015, 0, 200, [])]).withColumn("body", F.lit(body))
    row = B.explode_detail_pages(pages.unionByName(pages)).collect()
    assert [(r.snippet.title, r.statistics.viewCount, r.statistics.likeCount, r.statistics.commentCount)
            for r in row] == [('"viewCount": 1.50', "12.70", "1e3", "7.0")]


def test_walk_stops_at_cap_and_at_a_missing_page(spark):
    search = _search(spark, [(1, 1, 2015, 0, 200, ["a", "b"], True), (2, 1, 2015, 1, 200, ["c"], True),
                             (3, 2, 2015, 0, 200, ["d"], True), (4, 2, 2015, 2, 200, ["e"], False)])
    replay = {r.run_id: (r.pages, r.hits, r.outcome) for r in B.search_request_replay(search, cap=2).collect()}
    assert replay == {1: (1, 2, "cap"), 2: (1, 1, "missing_page")}


def test_merge_runs_keeps_latest_producing_run(spark):
    bronze = spark.createDataFrame([(1, 2015, 0, "a"), (2, 2015, 0, "b"), (1, 2016, 0, "c")],
                                   "run_id long, year int, pos long, id string")
    runs = spark.createDataFrame([(1, T0), (2, T0 + dt.timedelta(days=1))], "run_id long, started_at timestamp")
    got = sorted((r.year, r.run_id, r.id) for r in B.merge_runs(bronze, runs).collect())
    assert got == [(2015, 2, "b"), (2016, 1, "c")]


def test_catalog_filter_bounds_and_top_candidates(spark):
    ts = F.to_timestamp
    rows = [("v1", "video", "10", "2015-01-01 00:00:00", 5), ("v2", "video", "10", "2020-01-01 00:00:00", 9),
            ("v3", "video", "10", "2019-12-31 23:59:59", None), ("v4", "video", " 10", "2016-05-01 00:00:00", 1),
            ("v5", "playlist", "10", "2016-05-01 00:00:00", 1), ("v6", "video", "10", "2015-06-01 00:00:00", 5),
            ("v7", None, "10", "2015-06-01 00:00:00", 5)]
    cat = spark.createDataFrame(rows, "video_id string, kind string, category_id string, p string, view_count long") \
        .withColumn("published_at", ts("p")).withColumn("channel_id", F.lit("UC"))
    filtered = B.filter_catalog(cat)
    assert sorted((r.year, r.video_id) for r in filtered.collect()) == [(2015, "v1"), (2015, "v6"), (2019, "v3")]
    top = [(r.year, r.rank, r.video_id) for r in B.top_candidates_per_year(filtered, n=1).collect()]
    assert sorted(top) == [(2015, 1, "v1"), (2019, 1, "v3")]


def _walk_brute_force(search, detail, cap=200):
    """Plain-Python replay of the page walk and the detail answers over landed rows."""
    def parse(body):
        try:
            doc = json.loads(body, parse_float=str, parse_int=str)
        except ValueError:
            return None
        return doc if isinstance(doc, dict) else {}

    pages = {}
    for r in search.drop_duplicates("response_id").itertuples():
        pages.setdefault((r.run_id, r.year), []).append(r)
    replay, kept = {}, {}
    for key, rows in pages.items():
        rows.sort(key=lambda r: (r.page_no, r.response_id))
        hits, visited, outcome, ids = 0, 0, "missing_page", []
        for expected, r in enumerate(rows):
            if r.page_no != expected:
                break
            visited += 1
            doc = parse(r.body)
            if r.status >= 400 or doc is None:
                outcome = "failed"
                break
            items = doc.get("items") or []
            ids += [(it.get("id") or {}).get("videoId") for it in items]
            hits += len(items)
            if hits >= cap:
                outcome = "cap"
                break
            if "nextPageToken" not in doc:
                outcome = "last_page"
                break
        replay[key] = (visited, hits, outcome)
        if outcome != "failed":
            kept[key] = {i for i in ids[:cap] if i is not None}
    landed = {}
    answers = {}
    for r in detail.drop_duplicates("response_id").itertuples():
        doc = parse(r.body)
        if r.status >= 400 or doc is None:
            continue
        for pos, it in enumerate(doc.get("items") or []):
            answers.setdefault((r.run_id, r.year), []).append((r.batch_no, pos, it))
    for key, ids in kept.items():
        firsts, last = {}, {}
        for batch, pos, it in sorted(answers.get(key, []), key=lambda a: (a[0], a[1])):
            vid = it.get("id")
            if vid in ids:
                firsts.setdefault(vid, (batch, pos))
                last[vid] = it
        order = sorted(firsts, key=lambda v: firsts[v])
        for n, vid in enumerate(order):
            stats = last[vid].get("statistics") or {}
            views = stats.get("viewCount")
            landed[(key[0], key[1], vid)] = (n, None if views is None else str(views))
    return replay, landed


def test_walk_and_ingest_match_brute_force(spark, tables):
    import os
    import pandas as pd
    folder = os.path.join(tables, "sf0.1")
    search_pd = pd.read_parquet(os.path.join(folder, "search_pages.parquet"))
    detail_pd = pd.read_parquet(os.path.join(folder, "detail_pages.parquet"))
    replay, landed = _walk_brute_force(search_pd, detail_pd)
    search = spark.read.parquet(os.path.join(folder, "search_pages.parquet"))
    detail = spark.read.parquet(os.path.join(folder, "detail_pages.parquet"))
    got_replay = {(r.run_id, r.year): (r.pages, r.hits, r.outcome) for r in B.search_request_replay(search).collect()}
    assert got_replay == replay
    got = {(r.run_id, r.year, r.id): (r.pos, r.statistics.viewCount if r.statistics else None)
           for r in B.bronze_ingest_pages(search, detail).collect()}
    assert got.keys() == landed.keys()
    assert got == landed
    audit = {(r.run_id, r.year): (r.landed, r.search_failed) for r in B.ingest_audit(search, detail).collect()}
    per_pair = {}
    for run, year, _ in landed:
        per_pair[(run, year)] = per_pair.get((run, year), 0) + 1
    assert audit == {k: (per_pair.get(k, 0), v[2] == "failed") for k, v in replay.items()}


def test_catalog_ingest_matches_brute_force(spark, tables):
    import os
    import pandas as pd
    folder = os.path.join(tables, "sf0.1")
    cat = pd.read_parquet(os.path.join(folder, "video_catalog.parquet"))
    detail_pd = pd.read_parquet(os.path.join(folder, "detail_pages.parquet"))
    cat = cat[(cat.kind == "video") & (cat.category_id == "10") & cat.published_at.notna()]
    cat = cat.assign(year=cat.published_at.dt.tz_convert("UTC").dt.year)
    cat = cat[cat.year.between(2015, 2019)]
    cand = {}
    for year, grp in cat.groupby("year"):
        grp = grp.assign(v=grp.view_count.fillna(-1), nul=grp.view_count.isna())
        grp = grp.sort_values(["nul", "v", "video_id"], ascending=[True, False, True]).head(200)
        for rank, vid in enumerate(grp.video_id, start=1):
            cand[vid] = (int(year), rank)
    latest = {}
    for r in detail_pd.drop_duplicates("response_id").itertuples():
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        if r.status >= 400 or not isinstance(doc, dict):
            continue
        for pos, it in enumerate(doc.get("items") or []):
            vid = it.get("id")
            if vid in cand:
                k = (r.fetched_at, r.response_id, pos)
                if vid not in latest or k > latest[vid][0]:
                    latest[vid] = (k, it)
    want = {(cand[v][0], cand[v][1], v): (it.get("snippet") or {}).get("title") for v, (_, it) in latest.items()}
    rows = B.bronze_ingest_catalog(B.top_candidates_per_year(B.filter_catalog(
        spark.read.parquet(os.path.join(folder, "video_catalog.parquet")))),
        B.explode_detail_pages(spark.read.parquet(os.path.join(folder, "detail_pages.parquet")))).collect()
    got = {(r.year, r.rank, r.id): r.snippet.title if r.snippet else None for r in rows}
    assert got == want


def test_merge_runs_matches_brute_force(spark, tables):
    import os
    folder = os.path.join(tables, "sf0.1")
    search = spark.read.parquet(os.path.join(folder, "search_pages.parquet"))
    detail = spark.read.parquet(os.path.join(folder, "detail_pages.parquet"))
    rows = [(r.run_id, r.year, r.id) for r in B.bronze_ingest_pages(search, detail).collect()]
    starts = {r.run_id: (r.started_at, r.run_id) for r in B.run_order(search).collect()}
    current = {}
    for run, year, _ in rows:
        if year not in current or starts[run] > starts[current[year]]:
            current[year] = run
    want = sorted(r for r in rows if current[r[1]] == r[0])
    got = sorted((r.run_id, r.year, r.id) for r in
                 B.merge_runs(B.bronze_ingest_pages(search, detail), B.run_order(search)).collect())
    assert got == want and len({r[0] for r in rows}) >= 1
