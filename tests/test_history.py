"""Restated totals, search charts, lost files, catalog and channels, against plain computations over the tables."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clipstat import schemas as S
from clipstat.operators import bronze as B
from clipstat.operators import gold as G
from clipstat.operators.catalog import refresh_catalog
from clipstat.operators.silver import silver_from_lines, usable_items
from clipstat.plans import analytics_plans as AP
from clipstat.sources.tables import read_table


@pytest.fixture()
def folder(tables):
    return os.path.join(tables, "sf0.001")


def test_restated_totals_are_those_of_the_rows_landed_so_far(spark, folder):
    items = read_table(spark, folder, "bronze_items")
    found = {(r.as_of, r.year): r for r in AP.kpi_restatements(spark, folder).collect()}
    dates = usable_items(items).select("year", F.to_date("landed_at").alias("d")).distinct().collect()
    assert set(found) == {(r.d, r.year) for r in dates}
    days = sorted({d for d, _ in found})
    for day in {days[0], days[len(days) // 3], days[len(days) // 2], days[-1]}:
        landed = silver_from_lines(items.where(F.to_date("landed_at") <= F.lit(day)))
        for want in G.kpis(G.with_engagement(landed)).collect():
            last = found[max((d, y) for d, y in found if y == want.year and d <= day)]
            assert (last.total_videos, last.total_views, last.total_likes, last.total_comments) == (
                want.total_videos, want.total_views, want.total_likes, want.total_comments)
    for (day, year), r in found.items():
        before = [k for k in found if k[1] == year and k[0] < day]
        assert r.views_change == (r.total_views - found[max(before)].total_views if before else None)


def test_chart_places(spark, folder):
    pages = read_table(spark, folder, "search_pages")
    failed = {(r.run_id, r.year) for r in B.search_walk(pages).where("failed").collect()}
    order = {r.run_id: (r.started_at, r.run_id) for r in B.run_order(pages).collect()}
    charts = defaultdict(dict)
    for r in B.extract_video_ids(B.cap_search_hits(B.explode_search_pages(pages))).orderBy("rank").collect():
        if (r.run_id, r.year) not in failed:
            chart = charts[r.year].setdefault(r.run_id, {})
            chart.setdefault(r.video_id, len(chart) + 1)
    want = set()
    for year, runs in charts.items():
        past = defaultdict(list)
        previous = {}
        for run in sorted(runs, key=order.get):
            for video, place in runs[run].items():
                past[video].append(place)
                want.add((run, year, video, place, previous.get(video), min(past[video]), len(past[video])))
            previous = runs[run]
    assert set(map(tuple, AP.search_chart_history(spark, folder).collect())) == want


def test_refreshed_catalog(spark, folder):
    catalog, details = (read_table(spark, folder, t) for t in ("video_catalog", "detail_pages"))
    once = refresh_catalog(catalog, details)
    rows = {r.video_id: r for r in once.collect()}
    before = {r.video_id: r for r in catalog.collect()}
    latest = {}
    for r in B.explode_detail_pages(details).where("id IS NOT NULL").collect():
        key = (r.fetched_at, r.response_id, r.pos)
        latest[r.id] = max(latest.get(r.id, (key, r)), (key, r), key=lambda x: x[0])
    assert set(rows) == set(before) | set(latest)
    for video, r in rows.items():
        old, new = before.get(video), latest.get(video)
        assert r.refreshed_at == (new and new[1].fetched_at)
        assert (r.kind, r.category_id) == ((old.kind, old.category_id) if old else ("video", "10"))
        views = new and new[1].statistics and new[1].statistics.viewCount
        if views and views.isdigit():
            assert r.view_count == int(views)
        elif not new or views is None:
            assert r.view_count == (old.view_count if old else None)
    again = refresh_catalog(once.drop("refreshed_at"), details)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, rows.values()))


def test_channels(spark, folder):
    items = usable_items(read_table(spark, folder, "bronze_items")).where("snippet.channelId IS NOT NULL").collect()
    titles, videos, listed = defaultdict(list), defaultdict(dict), defaultdict(set)
    for r in sorted(items, key=lambda r: (r.landed_at, r.source_file, r.pos)):
        titles[r.snippet.channelId].append(r.snippet.channelTitle)
        if r.id is not None:
            videos[r.snippet.channelId][r.id] = r
    for r in read_table(spark, folder, "video_catalog").collect():
        listed[r.channel_id].add(r.video_id)
    found = {r.channel_id: r for r in AP.channel_directory(spark, folder).collect()}
    assert set(found) == set(titles) | set(listed)
    for channel, r in found.items():
        named = [t for t in titles.get(channel, []) if t is not None]
        assert (r.channel_name, r.names) == (named[-1] if named else None, sorted(set(named), key=str.encode))
        assert (r.videos, r.catalog_videos) == (len(videos.get(channel, {})), len(listed.get(channel, ())))
        assert r.not_landed == len(listed.get(channel, set()) - set(videos.get(channel, {})))


def test_corrected_genres(spark, folder):
    rows = [("Reggaeton mix", "nan", "reggaeton"), ("pop", "nan", "pop"), ("best R&B", "", "hip_hop"), ("xr&b", "", "other"),
            ("Песня", "nan", "russian"), ("x", "rock,metal", "rock"), ("x", "a,rap", "hip_hop"), (None, "nan", "other")]
    silver = spark.createDataFrame([(2015, str(i), t, "c", 10**i, 0, 0, g) for i, (t, g, _) in enumerate(rows)], S.SILVER)
    impact = G.genre_correction_impact(silver).collect()
    assert {(r.new_genre, d) for r in impact for d, x in enumerate(str(r.total_views)[::-1]) if x == "1"} == {
        (genre, i) for i, (_, _, genre) in enumerate(rows)}
    table = AP.genre_correction_impact(spark, folder).groupBy("year", F.col("old_genre").alias("genre")).agg(
        F.sum("videos").alias("videos"), F.sum("total_views").alias("total_views"))
    trends = G.music_trends(G.with_genre(G.with_engagement(silver_from_lines(read_table(spark, folder, "bronze_items")))))
    assert set(map(tuple, table.collect())) == set(map(tuple, trends.select("year", "genre", "videos", "total_views").collect()))
