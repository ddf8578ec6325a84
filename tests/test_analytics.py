"""Reports without SQL checked against brute-force Python over the same rows."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from clipstat import schemas as S
from clipstat.functions.genres import GENRE_RULES
from clipstat.operators import analytics as A
from clipstat.operators import gold as G
from clipstat.operators.genre_model import fit_genre_model
from clipstat.operators.silver import silver_from_lines, usable_items
from clipstat.plans import gold_plans as GP


def _silver(spark, tables, sf="sf0.01"):
    return silver_from_lines(spark.read.parquet(os.path.join(tables, sf, "bronze_items.parquet")))


def _head_share_brute(rows):
    out = {}
    for year in {r[0] for r in rows}:
        ys = sorted((r for r in rows if r[0] == year), key=lambda r: (-r[2], r[1] is None, r[1] or ""))
        k = math.ceil(len(ys) / 100)
        out[year] = (len(ys), k, sum(r[2] for r in ys[:k]), sum(r[2] for r in ys))
    return out


def test_view_concentration_matches_brute_force(spark, tables):
    silver = _silver(spark, tables)
    rows = [(r.year, r.video_id, r.view_count) for r in silver.select("year", "video_id", "view_count").collect()]
    got = {r.year: (r.videos, r.top_n, r.head_views, r.total_views) for r in A.view_concentration(silver).collect()}
    assert got == _head_share_brute(rows)


def test_view_concentration_on_large_tied_years(spark):
    # Made-up views with heavy ties and a negative count, enough rows to use the quantile buckets.
    rnd = random.Random(5)
    rows = [(2015 + i % 2, f"v{i}", rnd.choice([0, 5, 5, 5, 7, 100, 100, 10 ** 9, -3, rnd.randint(0, 10 ** 6)]))
            for i in range(6000)]
    df = spark.createDataFrame(rows, "year int, video_id string, view_count long")
    got = {r.year: (r.videos, r.top_n, r.head_views, r.total_views) for r in A.view_concentration(df).collect()}
    assert got == _head_share_brute(rows)


def test_frequent_tags_and_tag_counts(spark, tables):
    items = usable_items(spark.read.parquet(os.path.join(tables, "sf0.01", "bronze_items.parquet")))
    tags = A.silver_tags(A.winning_items(items))
    silver = _silver(spark, tables)
    n = {r.year: r["count"] for r in silver.groupBy("year").count().collect()}
    pairs = [(r.year, r.video_id, r.tag) for r in tags.collect()]
    truth = {}
    for y, _, t in pairs:
        truth[(y, t)] = truth.get((y, t), 0) + 1
    got = {(r.year, r.tag): r.videos for r in A.frequent_tags(A.winning_items(items)).collect()}
    for (y, t), c in truth.items():
        if c >= 0.01 * n[y]:
            assert got[(y, t)] == c
        if c < 0.005 * n[y]:
            assert (y, t) not in got
    assert len(set(pairs)) == len(pairs)


def test_quantiles_are_within_rank_error(spark, tables):
    silver = _silver(spark, tables)
    views = {}
    for r in silver.select("year", "view_count").collect():
        views.setdefault(r.year, []).append(r.view_count)
    for r in A.view_quantiles_by_year(silver).collect():
        vs = views[r.year]
        assert r.videos == len(vs)
        for p, v in ((0.5, r.p50_views), (0.9, r.p90_views), (0.99, r.p99_views)):
            below = sum(x < v for x in vs) / len(vs)
            above = sum(x > v for x in vs) / len(vs)
            assert below <= p + 0.01 and above <= 1 - p + 0.01


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(0, 20000).select((F.col("id") % 3).cast("int").alias("year"),
                                      (F.col("id") % 7001).cast("string").alias("channel_id"))
    got = {r.year: r.channels for r in A.approx_distinct_by_year(df, "channel_id", "videos", "channels").collect()}
    truth = {y: len({str(i % 7001) for i in range(20000) if i % 3 == y}) for y in range(3)}
    for y, est in got.items():
        assert abs(est - truth[y]) <= 0.05 * truth[y]


def test_rule_hits_add_up(spark, tables):
    hits = GP.genre_rule_hits(spark, os.path.join(tables, "sf0.01")).orderBy("rule").collect()
    assert [r.label for r in hits] == [label for label, _ in GENRE_RULES]
    classified = GP.classify_genre(spark, os.path.join(tables, "sf0.01"))
    assert sum(r.assigned for r in hits) == classified.where("genre != 'other'").count()
    assert all(r.matched >= r.assigned for r in hits)
    by_rule = {r.rule: r for r in hits}
    assert by_rule[17].assigned == 0 and by_rule[20].matched == 0


def test_genre_model_learns_the_rules(spark, tables):
    classified = GP.classified(spark, os.path.join(tables, "sf0.1")).select("year", "video_id", "text_clean", "genre")
    labelled = classified.where("genre != 'other'").checkpoint()
    train, held_out = labelled.randomSplit([0.8, 0.2], seed=11)
    scored = fit_genre_model(train).transform(held_out)
    accuracy = scored.select(F.avg((F.col("predicted_genre") == F.col("genre")).cast("double"))).first()[0]
    majority = held_out.groupBy("genre").count().agg(F.max("count")).first()[0] / held_out.count()
    assert accuracy >= 0.75 and accuracy > majority + 0.3


def test_channel_kpis_keep_null_names_and_rank_ties(spark):
    rows = [(2015, "a", "t", None, 10, 1, 1, "nan"), (2015, "b", "t", "X", 10, 0, 0, "nan"),
            (2015, "c", "t", "W", 10, 0, 0, "nan"), (2015, "d", "t", "x", 5, 0, 0, "nan")]
    engaged = G.with_engagement(spark.createDataFrame(rows, S.SILVER))
    kpis = A.channel_year_kpis(engaged)
    assert kpis.count() == 4
    top = [(r.rank, r.channel_name) for r in A.top_channels_by_year(kpis, n=2).orderBy("rank").collect()]
    assert top == [(1, "W"), (2, "X")]


def test_growth_is_followed_across_months_and_landings(spark):
    """Made-up landings: two in one month, a gap of months, ties at one time, dirty counts and a null id."""
    import datetime as dt
    at = [dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 31, 12), dt.datetime(2020, 4, 1)]
    rows = [("b/year=2015/a.json", 0, at[0], "v", "100"), ("b/year=2016/b.json", 0, at[1], "v", "90"),
            ("b/year=2016/b.json", 1, at[1], "v", "7"), ("b/year=2016/b.json", 0, at[1], "v", "90"),
            ("b/year=2015/c.json", 0, at[2], "v", str(2**63 - 1)), ("b/year=2015/a.json", 1, at[0], "V", "n/a"),
            ("b/year=2015/a.json", 2, at[0], None, "5"), ("misc/a.json", 0, at[1], "V", "5"),
            ("b/year=2015/a.json", 3, at[0], "w", str(-2**63)), ("b/year=2015/c.json", 3, at[2], "w", "1")]
    items = spark.createDataFrame([(f, p, t, i, (v,)) for f, p, t, i, v in rows],
                                  "source_file string, pos long, landed_at timestamp, id string, statistics struct<viewCount string>")
    got = sorted(tuple(r) for r in A.video_growth_history(usable_items(items)).collect())
    gain = 2**63 - 1 - 90
    assert got == [("V", at[0], 0, None, None, None, None), ("v", at[0], 100, None, None, None, None),
                   ("v", at[1], 90, at[0], 100, -10, -10 / 30.5), ("v", at[2], 2**63 - 1, at[1], 90, gain, gain / 60.5),
                   ("w", at[0], -2**63, None, None, None, None), ("w", at[2], 1, at[0], -2**63, None, None)]


def test_gap_words_keep_every_script(spark):
    rows = [("other", 10, "Été été 사랑해", "a,b"), ("other", 5, None, "nan"), ("rock", 7, "ÉTÉ x", "")]
    df = spark.createDataFrame(rows, "genre string, view_count long, title string, snippet_tags string")
    assert sorted(tuple(r) for r in A.genre_gap_words(df).collect()) == [
        ("a", 1, 10, 0), ("b", 1, 10, 0), ("nan", 1, 5, 0), ("été", 1, 10, 1), ("사랑해", 1, 10, 0)]
