"""clipstat: a Spark-native lake for music-video metadata.

Bronze (landed API responses and raw video items) is refined into a typed,
deduplicated silver table partitioned by year, and silver feeds the gold
reports: yearly KPIs, top videos, genre trends, top genres and genre coverage.
Every step is a lazy DataFrame transform built from native Spark expressions.
"""

__version__ = "0.1.0"
