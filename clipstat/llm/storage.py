"""Intermediate tables of a run, written to the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clipstat.sources.tables import shared_root


class Workspace:
    """A new folder below the shared folder for the tables that one run writes.

    A written table cuts the lineage: when an executor is lost, later steps
    start again from storage. ``drop`` removes a table once nothing reads it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
        self.written: set[str] = set()

    def table(self, name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{self.root}/{name}")
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        self.written.remove(name)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def tasks(spark: SparkSession) -> int:
    """How many parts a shuffle is dealt into."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
