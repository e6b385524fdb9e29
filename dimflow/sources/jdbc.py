"""Reading warehouse tables from a database over JDBC, in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple:
    """Smallest and largest key, computed by the database (one row comes back)."""
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).first()
    return row[0], row[1]


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
              key: str | None = None, partitions: int = 64) -> DataFrame:
    """Read a whole table; with ``key`` (an integer column) the read is split
    into ``partitions`` ranges of it, read by that many tasks at once. The
    ranges only split the work: rows outside them still go to the edge tasks,
    so nothing is lost."""
    if key is None:
        return spark.read.jdbc(url, table, properties=properties)
    lo, hi = key_bounds(spark, url, table, key, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, partitions), properties=properties)
