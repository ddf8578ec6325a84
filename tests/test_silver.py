"""Silver rows from both bronze layouts, file rejects and the silver job's writes."""

import os

from pyspark.sql import functions as F

from clipstat.operators import files as FL
from clipstat.operators import silver as SV
from clipstat.plans import jobs as J
from clipstat.sources.bronze import explode_array_files
from helpers import item, lines_df


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_keep_first_per_year_with_odd_rows(spark):
    rows = [
        ("b/year=2015/p2.json", 0, item("a", "later file", ["x"], "5")),
        ("b/year=2015/p1.json", 3, item("a", "first", ["y"], "12.7", "n/a")),
        ("b/year=2015/p1.json", 3, item("a", "first", ["y"], "12.7", "n/a")),   # exact landed copy
        ("b/year=2015/p1.json", 1, item(None, "null id one", None, "1")),
        ("b/year=2015/p1.json", 2, item(None, "null id two", None, "2")),
        ("b/year=2016/_p.json", 0, item("a", "other year", [], "1e3", statistics=True)),
        ("b/year=2016/p.JSON", 0, item("z", "upper-case suffix", [], "1")),
        ("misc/p.json", 0, item("m", "no year", [], "1")),
        ("b/year=0000/p.json", 0, item("q", "year zero", [], "1")),
        ("b/year=20171/p.json", 0, item("f", "five digits", None, None, snippet=False, statistics=False)),
    ]
    silver = SV.silver_from_lines(lines_df(spark, rows))
    got = _rows(silver, "year", "video_id", "title", "view_count", "like_count", "comment_count", "snippet_tags")
    assert got == sorted([
        (2015, "a", "first", 12, 0, 0, "y"),
        (2015, None, "null id one", 1, 0, 0, "nan"),
        (2016, "a", "other year", 1000, 0, 0, ""),
        (2017, "f", None, 0, 0, 0, "nan"),
    ], key=repr)


def test_keep_first_per_file_keeps_one_row_per_file(spark):
    rows = [
        ("b/year=2015/p1.json", 0, item("a", "one", None, "1")),
        ("b/year=2015/p1.json", 1, item("a", "one again", None, "2")),
        ("b/year=2015/p2.json", 0, item("a", "two", None, "3")),
    ]
    got = _rows(SV.dedup_keep_first_per_file(lines_df(spark, rows)), "source_file", "video_id", "title")
    assert got == [("b/year=2015/p1.json", "a", "one"), ("b/year=2015/p2.json", "a", "two")]


def test_flatten_video_items_names(spark):
    rows = [("b/year=2015/p.json", 0, item("a", "t", ["x"], "1"))]
    flat = SV.flatten_video_items(lines_df(spark, rows).drop("landed_at"))
    assert flat.columns == ["source_file", "pos", "video_id", "title", "published_at", "channel_id",
                            "channel_name", "description", "snippet_tags", "view_count", "like_count",
                            "statistics_favoritecount", "comment_count"]


# Made-up file contents for the test: valid, byte-order-marked, lone object, truncated and junk files.
ARRAY_FILES = [
    ("b/year=2015/a.json", '[{"id":"x","snippet":{"title":"T","tags":"solo"},"statistics":{"viewCount":12.5}},'
                           ' {"id":"y","snippet":{"tags":null}}]'),
    ("b/year=2015/bom.json", "﻿" + '[{"id":"x","snippet":{"title":"later"}}]'),
    ("b/year=2016/lone.json", '{"id":"l","snippet":{"tags":["p","q"]},"statistics":{"viewCount":"7"}}'),
    ("b/year=2016/cut.json", '[{"id":"c"'),
    ("b/year=2016/empty.json", ""),
    ("b/year=2016/none.json", "[]"),
    ("b/year=2016/junk.json", "{not json"),
    ("b/year=2016/notes.txt", "prose"),
    ("misc/data.json", '[{"id":"m"}]'),
]


def _files(spark):
    return spark.createDataFrame([(p, c) for p, c in ARRAY_FILES], "path string, content string")


def test_array_files_parse_and_reject(spark):
    items = explode_array_files(_files(spark))
    assert _rows(items, "path", "pos", "id") == sorted([
        ("b/year=2015/a.json", 0, "x"), ("b/year=2015/a.json", 1, "y"), ("b/year=2015/bom.json", 0, "x"),
        ("b/year=2016/lone.json", 0, "l"), ("misc/data.json", 0, "m")], key=repr)
    silver = SV.to_silver(SV.usable_items(SV.array_items(items)))
    assert _rows(silver, "year", "video_id", "title", "view_count", "snippet_tags") == sorted([
        (2015, "x", "T", 12, "solo"), (2015, "y", None, 0, "nan"), (2016, "l", None, 7, "p,q")], key=repr)
    rejects = FL.bronze_file_rejects(_files(spark), None)
    assert _rows(rejects, "path", "reason") == sorted([
        ("b/year=2016/cut.json", "invalid_json"), ("b/year=2016/empty.json", "empty"),
        ("b/year=2016/none.json", "no_items"), ("b/year=2016/junk.json", "invalid_json"),
        ("b/year=2016/notes.txt", "not_json_name"), ("misc/data.json", "no_year")], key=repr)


def test_silver_job_replaces_only_produced_years_and_is_repeatable(spark, scratch):
    root = os.path.join(scratch, "silver")
    first = [("b/year=2015/p.json", 0, item("a", "old", None, "1")),
             ("b/year=2016/p.json", 0, item("b", "keep", None, "1"))]
    J.silver_job(spark, lines_df(spark, first), root)
    second = [("b/year=2015/p.json", 0, item("a", "new", None, "2"))]
    J.silver_job(spark, lines_df(spark, second), root)
    J.silver_job(spark, lines_df(spark, second), root)
    got = _rows(J.read_silver(spark, root), "year", "video_id", "title")
    assert got == [(2015, "a", "new"), (2016, "b", "keep")]
    before = sorted(os.listdir(os.path.join(root, "year=2016")))
    J.silver_job(spark, lines_df(spark, second), root, years=[2015])
    assert sorted(os.listdir(os.path.join(root, "year=2016"))) == before


def test_silver_job_with_empty_input_writes_nothing(spark, scratch):
    root = os.path.join(scratch, "silver")
    J.silver_job(spark, lines_df(spark, [("b/year=2015/p.json", 0, item("a", "t", None, "1"))]), root)
    J.silver_job(spark, lines_df(spark, [("misc/p.json", 0, item("a", "t", None, "1"))]), root)
    assert _rows(J.read_silver(spark, root), "year", "video_id") == [(2015, "a")]


def test_silver_matches_repartitioned_input(spark, tables):
    items = spark.read.parquet(os.path.join(tables, "sf0.001", "bronze_items.parquet"))
    a = SV.silver_from_lines(items)
    b = SV.silver_from_lines(items.repartition(7, F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_read_bronze_lines_from_files(spark, scratch):
    from clipstat.sources.bronze import read_bronze_lines
    root = os.path.join(scratch, "bronze")
    for year, rows in ((2015, ['{"pos": 0, "id": "a", "statistics": {"viewCount": "3"}}',
                               '{"pos": 1, "id": "b", "snippet": {"tags": ["x"]}}']),
                       (2016, ['{"pos": 0, "id": "c"}'])):
        os.makedirs(os.path.join(root, f"year={year}"))
        with open(os.path.join(root, f"year={year}", "part-0.json"), "w") as fh:
            fh.write("\n".join(rows) + "\n")
    with open(os.path.join(root, "year=2016", "notes.txt"), "w") as fh:
        fh.write("not bronze\n")
    silver = SV.silver_from_lines(read_bronze_lines(spark, root))
    assert _rows(silver, "year", "video_id", "view_count", "snippet_tags") == [
        (2015, "a", 3, "nan"), (2015, "b", 0, "x"), (2016, "c", 0, "nan")]
    only = read_bronze_lines(spark, root, years=[2016])
    assert [r.id for r in only.collect()] == ["c"]


def test_plain_lines_keep_file_order_and_malformed_ones_are_set_aside(spark, scratch):
    from clipstat.sources.bronze import malformed_lines, read_bronze_lines
    root = os.path.join(scratch, "plain")
    os.makedirs(os.path.join(root, "year=2015"))
    # Made-up lines for the test, one of them cut off.
    with open(os.path.join(root, "year=2015", "a.json"), "w") as fh:
        fh.write('{"id": "v", "snippet": {"title": "z first"}}\n{"id": "w", "snip\n'
                 '{"id": "v", "snippet": {"title": "a second"}}\n{"id": "t", "snippet": {"tags": "solo"}}\n')
    silver = SV.silver_from_lines(read_bronze_lines(spark, root))
    assert _rows(silver, "video_id", "title") == [("t", None), ("v", "z first")]
    assert [r.line for r in malformed_lines(spark, root).collect()] == ['{"id": "w", "snip']


def _coerce_model(text):
    """Plain-Python statement of the count rule."""
    import decimal
    import re
    if text is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return 0
    value = int(decimal.Decimal(text))
    return value if -2 ** 63 <= value < 2 ** 63 else 0


def test_array_silver_matches_brute_force(spark, tables):
    import json
    import re
    import pandas as pd
    folder = os.path.join(tables, "sf0.1")
    files = pd.read_parquet(os.path.join(folder, "bronze_files.parquet"))
    best = {}
    for f in files.itertuples():
        m = re.search(r"year=(\d{4})", f.path)
        if not f.path.endswith(".json") or not m or int(m.group(1)) == 0:
            continue
        text = f.content[1:] if f.content.startswith("\ufeff") else f.content
        try:
            doc = json.loads(text)
        except ValueError:
            continue
        items = [doc] if isinstance(doc, dict) else doc
        if not isinstance(items, list) or not all(isinstance(i, dict) for i in items):
            continue
        for pos, it in enumerate(items):
            key = (int(m.group(1)), it.get("id"))
            if key not in best or (f.path, pos) < best[key][0]:
                best[key] = ((f.path, pos), it)
    want = {}
    for key, (_, it) in best.items():
        stats, snip = it.get("statistics") or {}, it.get("snippet") or {}
        def text_of(v):
            return None if v is None else (v if isinstance(v, str) else json.dumps(v))
        tags = snip.get("tags")
        joined = "nan" if tags is None else (tags if isinstance(tags, str) else ",".join(t for t in tags if t is not None))
        want[key] = (_coerce_model(text_of(stats.get("viewCount"))), _coerce_model(text_of(stats.get("likeCount"))),
                     _coerce_model(text_of(stats.get("commentCount"))), joined, snip.get("title"))
    silver = SV.to_silver(SV.usable_items(SV.array_items(explode_array_files(
        spark.read.parquet(os.path.join(folder, "bronze_files.parquet"))))))
    got = {(r.year, r.video_id): (r.view_count, r.like_count, r.comment_count, r.snippet_tags, r.title)
           for r in silver.collect()}
    assert got == want
