"""Column functions: text folding, genre rules, counts, tags, paths, timestamps, engagement."""

import math
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clipstat.functions.counts import coerce_count
from clipstat.functions.engagement import engagement_rate
from clipstat.functions.genres import CORRECTED_RULES, classify_genre
from clipstat.functions.paths import year_from_path
from clipstat.functions.tags import join_tags
from clipstat.functions.text import build_search_text, normalize_text
from clipstat.functions.timestamps import parse_published_at

TEXT_VECTORS = [
    (None, "", "other"),
    ("  ¡Electrónica!  2019 ", "electronica 2019", "electro"),
    ("K Pop", "k pop", "k_pop"),
    ("kpopper", "kpopper", "k_pop"),
    ("Reggaetón", "reggaeton", "other"),
    ("reggaeto", "reggaeto", "reggaeton"),
    ("R&B", "rb", "other"),
    ("HipHop", "hiphop", "hip_hop"),
    ("rock rap", "rock rap", "hip_hop"),
    ("pop", "pop", "other"),
    ("pop - live", "pop - live", "other"),
    ("pop rock", "pop rock", "pop"),
    ("rock pop", "rock pop", "rock"),
    ("post-punk", "post-punk", "rock"),
    ("rock,metal", "rockmetal", "other"),
    ("lo-fi", "lo-fi", "other"),
    ("meditation", "meditation", "ambient"),
    ("432Hz", "432hz", "meditation"),
    ("balada", "balada", "romantic"),
    ("Latino", "latino", "latin"),
    ("Привет", "", "other"),
    ("İNDİE", "indie", "pop"),
    ("Straße Øl ＲＯＣＫ", "strae l", "other"),
    ("tab\tand nbsp em\x1cfs", "tab and nbsp em fs", "other"),
]


def test_text_and_genre_vectors(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TEXT_VECTORS], "t string")
    got = df.select(normalize_text(F.col("t")).alias("c")).select("c", classify_genre(F.col("c")).alias("g")).collect()
    assert [(r.c, r.g) for r in got] == [(c, g) for _, c, g in TEXT_VECTORS]


def _model(text):
    """Plain-Python statement of the cleaning rule, used as an independent model."""
    if not text:
        return ""
    t = unicodedata.normalize("NFD", text.lower())
    t = "".join(c for c in t if unicodedata.category(c) != "Mn")
    t = "".join(c if (c in "abcdefghijklmnopqrstuvwxyz0123456789-" or c.isspace()) else "" for c in t)
    return " ".join(t.split())


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=30),
                min_size=1, max_size=20))
def test_normalize_text_matches_model_and_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(normalize_text(F.col("t")).alias("c")).select("c", normalize_text(F.col("c")).alias("cc")).collect()
    assert [r.c for r in got] == [_model(t) for t in texts]
    assert [r.cc for r in got] == [r.c for r in got]


def test_corrected_rules_fix_reggaeton_and_pop(spark):
    df = spark.createDataFrame([("reggaeton",), ("best pop",)], "t string")
    got = [r.g for r in df.select(classify_genre(F.col("t"), CORRECTED_RULES).alias("g")).collect()]
    assert got == ["reggaeton", "pop"]


def test_split_tags_keeps_tag_words_apart(spark):
    df = spark.createDataFrame([("Song", "rock,metal")], "title string, tags string")
    fused = df.select(normalize_text(build_search_text("title", "tags")).alias("c")).first().c
    split = df.select(normalize_text(build_search_text("title", "tags", split_tags=True)).alias("c")).first().c
    assert (fused, split) == ("song rockmetal", "song rock metal")


@pytest.mark.parametrize("text,expected", [
    ("7", 7), ("12.7", 12), ("-12.7", -12), ("1e3", 1000), ("+5", 5), (".9", 0), ("-0.5", 0),
    ("1,000", 0), ("abc", 0), ("1d", 0), ("", 0), (None, 0), ("n/a", 0), (" 7", 0),
    ("9223372036854775807", 9223372036854775807), ("9223372036854775808", 0), ("1e19", 0),
    ("8000000000", 8000000000), ("1.5E2", 150),
])
def test_coerce_count(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(coerce_count(F.col("t")).alias("v")).first().v == expected


def test_join_tags(spark):
    df = spark.createDataFrame([(["a", "b c"],), ([],), (None,), (["x", None, "", "y,z"],)], "t array<string>")
    got = [r.v for r in df.select(join_tags(F.col("t")).alias("v")).collect()]
    assert got == ["a,b c", "", "nan", "x,,y,z"]


def test_year_from_path(spark):
    paths = ["a/year=2015/x.json", "year=20151/x.json", "year=2015/year=2016/x.json", "year=15/x.json",
             "year=0000/x.json", "misc/x.json"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r.y for r in df.select(year_from_path(F.col("p")).alias("y")).collect()]
    assert got == [2015, 2015, 2015, None, 0, None]


def test_parse_published_at(spark):
    df = spark.createDataFrame([("2017-01-13T05:00:02Z",), ("2017-01-13T05:00:02.5+02:00",), ("not a date",),
                                (None,), ("",)], "t string")
    got = [r.v for r in df.select(F.date_format(parse_published_at(F.col("t")), "yyyy-MM-dd HH:mm:ss.S").alias("v"))
           .collect()]
    assert got == ["2017-01-13 05:00:02.0", "2017-01-13 03:00:02.5", None, None, None]


def test_engagement_rate_zero_views(spark):
    df = spark.createDataFrame([(0, 0, 0), (0, 3, 1), (0, -5, 1), (100, 5, 5)], "v long, l long, c long")
    got = [r.e for r in df.select(engagement_rate("v", "l", "c").alias("e")).collect()]
    assert got[0] == 0.0 and got[1] == math.inf and got[2] == -math.inf and got[3] == 0.1
    nulls = [r.e for r in df.select(engagement_rate("v", "l", "c", "null").alias("e")).collect()]
    assert nulls[:3] == [None, None, None]


def test_fold_table_covers_every_folding_character():
    import sys
    from clipstat.functions.text import _fold_entry, _fold_table
    beyond = [cp for cp in range(0x10000, sys.maxunicode + 1) if _fold_entry(chr(cp)) is not None]
    assert beyond == []
    src, dst = _fold_table()
    assert len(src) == len(dst) and "ó" in src and dst[src.index("İ")] == "i"
