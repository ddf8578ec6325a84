"""Whole JSON Lines files: splitting, silver rows in file order, and the lines that silver skips."""

import json
import os
import re

from clipstat.operators import files as FL
from clipstat.plans import jobs as J
from helpers import item, lines_df

# Made-up files for the test: mixed line ends, broken lines and a separator inside a title.
FILES = [
    ("b/year=2015/b.json", '{"id":"a","snippet":{"title":"later file"}}'),
    ("b/year=2015/a.json", '﻿{"id":"a","snippet":{"title":"one line","tags":"solo"},"statistics":{"viewCount":12.70}}\r\n'
                           ' \t\r\n{"id":"a","snippet":{"title":"second"}}\n{"id":"c"\n{"id":"d"}{"id":"e"}\n{"id":"f"} x\n'
                           'null\n"text"\n[{"id":"g"}]\n {"snippet":{"title":"no id"}} \n{}\n{"id":"h"}'),
    ("b/year=2015/empty.json", ""),
    ("b/year=0000/z.json", '{"id":"z"}\nnull\n'),
    ("misc/m.json", '{"id":"m"}'),
    ("b/year=2015/notes.txt", "prose"),
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_lines_become_silver_in_file_order(spark, scratch):
    files = spark.createDataFrame(FILES, "path string, content string")
    silver = J.silver_line_files_job(spark, files, f"{scratch}/silver", f"{scratch}/rejects")
    assert _rows(silver.select("year", "video_id", "title", "view_count", "snippet_tags")) == sorted([
        (2015, "a", "one line", 12, "solo"), (2015, None, "no id", 0, "nan"), (2015, "h", None, 0, "nan")], key=repr)
    assert _rows(spark.read.parquet(f"{scratch}/rejects").select("path", "pos", "reason", "line")) == sorted([
        ("b/year=2015/a.json", 3, "invalid_json", '{"id":"c"'), ("b/year=2015/a.json", 4, "invalid_json", '{"id":"d"}{"id":"e"}'),
        ("b/year=2015/a.json", 5, "invalid_json", '{"id":"f"} x'), ("b/year=2015/a.json", 6, "not_object", "null"),
        ("b/year=2015/a.json", 7, "not_object", '"text"'), ("b/year=2015/a.json", 8, "not_object", '[{"id":"g"}]'),
        ("b/year=0000/z.json", 0, "year_zero", '{"id":"z"}'), ("b/year=0000/z.json", 1, "year_zero", "null"),
        ("misc/m.json", 0, "no_year", '{"id":"m"}'), ("b/year=2015/notes.txt", 0, "not_json_name", "prose")], key=repr)


def test_files_without_usable_lines_replace_nothing(spark, scratch):
    files = spark.createDataFrame(FILES, "path string, content string")
    J.silver_line_files_job(spark, files, f"{scratch}/silver", f"{scratch}/rejects")
    none = J.silver_line_files_job(spark, files.where("path = 'misc/m.json'"), f"{scratch}/silver", f"{scratch}/rejects")
    assert none.count() == 0
    assert J.read_silver(spark, f"{scratch}/silver").count() == 3


def test_landed_copies_are_rejected_once(spark):
    rows = [("misc/p.json", 0, item("m")), ("misc/p.json", 0, item("m")), ("b/year=2015/p.json", 0, item("a"))]
    files = spark.createDataFrame([], "path string, content string")
    assert _rows(FL.rejected_rows_and_lines(lines_df(spark, rows), files)) == [
        ("bronze_items", "misc/p.json", 0, "no_year", None)]


def _plain_lines(files):
    """(path, pos, line, value) of every non-blank line; value is None where the line is not one JSON value."""
    for path, content in files:
        for pos, line in enumerate(re.split("\r?\n", content.removeprefix("﻿"))):
            if line.strip(" \t\r\n"):
                try:
                    yield path, pos, line, (json.loads(line),)
                except ValueError:
                    yield path, pos, line, None
