"""Builders of small bronze inputs for the tests."""

from clipstat import schemas as S


def item(vid, title=None, tags=None, views=None, likes=None, comments=None, channel="ch", published=None,
         snippet=True, statistics=True, description=None):
    """A video item as a Row-compatible tuple (id, snippet, statistics)."""
    snip = (title, published, "UCx", channel, description, tags) if snippet else None
    stats = (views, likes, None, comments) if statistics else None
    return vid, snip, stats


def lines_df(spark, rows):
    """bronze_items-shaped DataFrame from (source_file, pos, item) triples."""
    import datetime as dt
    landed = dt.datetime(2020, 1, 1)
    data = [(f, p, landed, *it) for f, p, it in rows]
    return spark.createDataFrame(data, S.BRONZE_LINE)
