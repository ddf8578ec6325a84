"""Gold reports on a small hand-checked silver table, and the gold job's writes."""

import math
import os
import re

from pyspark.sql import functions as F

from clipstat import schemas as S
from clipstat.functions import genres
from clipstat.operators import gold as G
from clipstat.plans import jobs as J

# year, video_id, title, channel, views, likes, comments, tags
SILVER_ROWS = [
    (2015, "a1", "K-Pop hit", "c", 1000, 90, 10, "nan"),
    (2015, "a2", "Best Pop song", "c", 600, 6, 6, "nan"),
    (2015, "a3", "song", "c", 700, 20, 2, "rock,metal"),
    (2015, "a4", "other", "c", 500, 20, 2, ""),
    (2015, "a5", "Salsa night", "c", 100, 1, 1, "nan"),
    (2015, "a6", "Rock on", "c", 100, 0, 0, "nan"),
    (2015, "a7", "Piano", "c", 0, 0, 0, "nan"),
    (2016, "a1", "K-Pop hit", "c", 500, 5, 0, "nan"),
    (2016, "b2", "plain", "c", 0, 3, 1, "nan"),
    (2017, "c1", "Gospel", "c", 0, 0, 0, "nan"),
]


def _silver(spark):
    return spark.createDataFrame(SILVER_ROWS, S.SILVER)


def _round(v):
    if v is None or (isinstance(v, float) and (math.isinf(v) or math.isnan(v))):
        return v
    return round(v, 6) if isinstance(v, float) else v


def test_kpis(spark):
    got = {r.year: tuple(_round(x) for x in r) for r in G.kpis(G.with_engagement(_silver(spark))).collect()}
    assert got[2015] == (2015, 7, 3000, 428.571429, 137, 21, 0.030776)
    assert got[2016][:6] == (2016, 2, 500, 250.0, 8, 1) and got[2016][6] == math.inf
    assert got[2017] == (2017, 1, 0, 0.0, 0, 0, 0.0)


def test_music_trends_and_coverage(spark):
    classified = G.with_genre(G.with_engagement(_silver(spark)))
    trends = {(r.year, r.genre): (r.videos, r.total_views) for r in G.music_trends(classified).collect()}
    assert trends == {(2015, "k_pop"): (1, 1000), (2015, "pop"): (1, 600), (2015, "other"): (2, 1200),
                      (2015, "salsa"): (1, 100), (2015, "rock"): (1, 100), (2015, "instrumental"): (1, 0),
                      (2016, "k_pop"): (1, 500), (2016, "other"): (1, 0), (2017, "religious"): (1, 0)}
    dense = G.music_trends(classified, dense=True)
    assert dense.count() == 3 * 7
    empty = dense.where("year = 2017 AND genre = 'pop'").first()
    assert (empty.videos, empty.total_views, empty.avg_views, empty.avg_engagement) == (0, 0, None, None)
    cov = {r.year: (r.total_views, r.other_views, r.other_views_share, r.classified_views_share)
           for r in G.genre_coverage(classified).collect()}
    assert cov[2015] == (3000, 1200, 0.4, 0.6) and cov[2016] == (500, 0, 0.0, 1.0)
    assert cov[2017] == (0, 0, None, None)
    split = {r.year: r.other_views for r in G.genre_coverage(G.with_genre(
        G.with_engagement(_silver(spark)), split_tags=True)).collect()}
    assert split[2015] == 500


def test_top_lists_break_ties(spark):
    engaged = G.with_engagement(_silver(spark))
    top = [(r.year, r.video_id) for r in G.top_videos(engaged).orderBy("year", F.desc("view_count"), "video_id")
           .collect()]
    assert top == [(2015, "a1"), (2015, "a3"), (2015, "a2"), (2015, "a4"), (2015, "a5"),
                   (2016, "a1"), (2016, "b2"), (2017, "c1")]
    genres = G.top_genre_by_year(G.with_genre(engaged))
    assert genres.where("year = 2015").count() == 5
    assert {r.genre for r in genres.where("year = 2015").collect()} == {"other", "k_pop", "pop", "rock", "salsa"}


def test_gold_job_is_repeatable(spark, scratch):
    silver_root, gold_root = os.path.join(scratch, "silver"), os.path.join(scratch, "gold")
    _silver(spark).write.partitionBy("year").parquet(silver_root)
    first = sorted(J.gold_job(spark, silver_root, gold_root).collect())
    second = sorted(J.gold_job(spark, silver_root, gold_root).collect())
    assert first == second
    for report in J.GOLD_REPORTS:
        assert spark.read.parquet(os.path.join(gold_root, report)).count() > 0
    kpis = spark.read.parquet(os.path.join(gold_root, "kpis"))
    assert kpis.count() == 3


def test_growth_uses_previous_calendar_year(spark):
    trends = spark.createDataFrame([(2015, "pop", 100), (2016, "pop", 150), (2018, "pop", 0), (2019, "pop", 5)],
                                   "year int, genre string, total_views long")
    got = [(r.year, r.prev_views, r.change, r.growth) for r in G.genre_growth(trends).orderBy("year").collect()]
    assert got == [(2015, None, None, None), (2016, 100, 50, 0.5), (2018, None, None, None), (2019, 0, 5, None)]


def test_reports_agree_with_each_other(spark, tables):
    from clipstat.operators.silver import silver_from_lines
    items = spark.read.parquet(os.path.join(tables, "sf0.01", "bronze_items.parquet"))
    engaged = G.with_engagement(silver_from_lines(items))
    classified = G.with_genre(engaged)
    kpis = {r.year: (r.total_videos, r.total_views, r.total_likes) for r in G.kpis(engaged).collect()}
    sums = {}
    for r in G.music_trends(classified).collect():
        v, t, l = sums.get(r.year, (0, 0, 0))
        sums[r.year] = (v + r.videos, t + r.total_views, l + r.total_likes)
    assert sums == kpis
    for r in G.genre_coverage(classified).collect():
        assert r.total_views == kpis[r.year][1]
        assert abs(r.other_views_share + r.classified_views_share - 1.0) < 1e-12
    shuffled = G.kpis(G.with_engagement(silver_from_lines(items.repartition(5, F.rand(1)))))
    assert {r.year: (r.total_videos, r.total_views, r.total_likes) for r in shuffled.collect()} == kpis


def test_end_to_end_from_array_files_on_disk(spark, scratch):
    import json
    from clipstat.sources.bronze import read_bronze_array_files
    bronze = os.path.join(scratch, "bronze")
    # Made-up bronze files for the test, one of them unreadable.
    files = {
        "year=2015/batch=a/data.json": [
            {"id": "a1", "snippet": {"title": "K-Pop hit", "channelTitle": "c"},
             "statistics": {"viewCount": "1000", "likeCount": "90", "commentCount": "10"}},
            {"id": "a2", "snippet": {"title": "Rock on", "tags": ["live"]},
             "statistics": {"viewCount": 100, "likeCount": "1"}},
            {"id": "a1", "snippet": {"title": "duplicate, later"}, "statistics": {"viewCount": "5"}}],
        "year=2016/batch=b/data.json": [{"id": "b1", "snippet": {"title": "plain"},
                                         "statistics": {"viewCount": "0", "likeCount": "3"}}],
    }
    for rel, items in files.items():
        os.makedirs(os.path.dirname(os.path.join(bronze, rel)), exist_ok=True)
        with open(os.path.join(bronze, rel), "w") as fh:
            json.dump(items, fh)
    os.makedirs(os.path.join(bronze, "year=2016/batch=c"))
    with open(os.path.join(bronze, "year=2016/batch=c/data.json"), "w") as fh:
        fh.write('[{"id": "cut"')
    array_files = read_bronze_array_files(spark, bronze)
    silver_root, gold_root = os.path.join(scratch, "silver"), os.path.join(scratch, "gold")
    J.silver_job(spark, None, silver_root, os.path.join(scratch, "rejects"), array_files=array_files)
    trends = {(r.year, r.genre): r.videos for r in J.gold_job(spark, silver_root, gold_root).collect()}
    assert trends == {(2015, "k_pop"): 1, (2015, "rock"): 1, (2016, "other"): 1}
    kpis = {r.year: (r.total_videos, r.total_views, r.avg_engagement)
            for r in spark.read.parquet(os.path.join(gold_root, "kpis")).collect()}
    assert kpis[2015] == (2, 1100, (0.1 + 0.01) / 2) and kpis[2016][:2] == (1, 0)
    assert kpis[2016][2] == math.inf
    rejects = spark.read.parquet(os.path.join(scratch, "rejects")).collect()
    assert [(r.reason, r.path.endswith("batch=c/data.json")) for r in rejects] == [("invalid_json", True)]


def test_totals_outside_64_bits_are_null(spark, scratch):
    most = 2**63 - 1
    rows = [(2015, "a", "k-pop", "c", most, 1, 1, ""), (2015, "b", "rap", "c", most, 1, 1, ""),
            (2016, "a", "rap", "c", most, 1, 1, ""), (2016, "b", "rap", "c", 1, 2, 1, "")]
    silver = spark.createDataFrame(rows, S.SILVER)
    assert {r.year: (r.total_views, r.total_likes) for r in G.kpis(G.with_engagement(silver)).collect()} == {
        2015: (None, 2), 2016: (None, 3)}
    trends = J.gold_job(spark, silver, scratch)
    assert {(r.year, r.genre): r.total_views for r in trends.collect()} == {
        (2015, "k_pop"): most, (2015, "hip_hop"): most, (2016, "hip_hop"): None}
    kpis = J.read_gold(spark, scratch, "kpis")
    assert {r.year: (r.total_views, r.total_likes, round(r.avg_views / 2**62, 6)) for r in kpis.collect()} == {
        2015: (None, 2, 2.0), 2016: (None, 3, 1.0)}
    assert {r.year: r.total_views for r in J.read_gold(spark, scratch, "genre_coverage").collect()} == {2015: None, 2016: None}


def test_few_rows_can_hold_the_top_videos(spark):
    """The bound comes from the genres' best videos; a year with fewer genres than places keeps all its rows."""
    rows = [(2015, f"v{i}", ["k-pop", "rap", "salsa", "rock", "edm", "cumbia", "x"][i % 7], "c", (i * 37) % 101, 0, 0, "")
            for i in range(100)] + [(2016, f"v{i}", "rap", "c", i, 0, 0, "") for i in range(9)]
    silver = G.with_engagement(spark.createDataFrame(rows, S.SILVER))
    likely = silver.where(G.views_of_top(G.genre_measures(G.with_genre(silver))))
    ids = lambda df: sorted((r.year, r.video_id) for r in df.collect())
    assert ids(G.top_videos(likely)) == ids(G.top_videos(silver))
    assert likely.where("year = 2015").count() < 20 and likely.where("year = 2016").count() == 9
    assert silver.where(G.views_of_top(G.genre_measures(G.with_genre(silver.limit(0))))).count() == 0


def test_combined_search_changes_no_label(spark):
    terms = ["k-pop", "kpop", "k popular", "reggaeto", "reggaeton", "trap", "trapped", "indie-pop", "pop", "pop song", "dj x",
             "sleep", "meditation", "latino", "", "nothing here", "\u0430", "healing", "gospel choir"]
    for rules in (genres.GENRE_RULES, genres.CORRECTED_RULES):
        found = spark.createDataFrame([(t,) for t in terms], "t string").select("t", genres.classify_genre("t", rules).alias("g"))
        for r in found.collect():
            assert r.g == next((label for label, p in rules if re.search(p, r.t)), "other"), r.t


def test_yearly_and_genre_reports_from_one_pass(spark):
    most = 2**63 - 1
    rows = [(2015, "a", 10, 3, 2, "pop"), (2015, None, 7, 0, 0, "pop"), (2015, "b", 0, 1, 0, "rock"), (2015, "b", 0, -1, 0, "rock"),
            (2016, "c", most, 1, 1, "pop"), (2016, "d", most, 1, 1, "rock"), (2017, "e", most, 0, 0, "pop"), (2017, "f", 1, 0, 0, "pop"),
            (2018, "g", 0, 0, 0, "other"), (None, "h", 5, 1, 0, "other")]
    videos = G.with_engagement(spark.createDataFrame(
        rows, "year int, video_id string, view_count long, like_count long, comment_count long, genre string"))
    for some in (videos, videos.limit(0)):
        totals = G.year_and_genre_totals(some)
        for report in (G.kpis, G.music_trends, lambda df: G.music_trends(df, dense=True)):
            assert report(totals).schema == report(some).schema
            assert sorted(map(str, report(totals).collect())) == sorted(map(str, report(some).collect()))
