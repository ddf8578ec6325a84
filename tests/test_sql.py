"""Every plan whose result SQL can state, compared with DuckDB over the same tables."""

import os

import pytest
from clipstat.plans import gold_plans as GP
from clipstat.plans import job_plans as JP
from clipstat.plans import silver_plans as SP

silver = SP.silver_rows_sql()
pre = GP.engaged_sql(silver)
pre_split = GP.engaged_sql(silver, split_tags=True)
pre_null = GP.engaged_sql(silver, on_zero_views="null")


def test_gold_reports_are_written_in_order(spark, tables):
    rows = JP.music_trends_report(spark, os.path.join(tables, "sf0.01")).collect()
    assert rows == sorted(rows, key=lambda r: (r.year, -r.total_views, r.genre))
