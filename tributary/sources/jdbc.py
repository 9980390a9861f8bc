"""Parallel reads of operational tables.

An operational table is read in key ranges so that many tasks share the
extract.  With a JDBC URL the ranges become ``spark.read.jdbc`` partitions;
Spark's partitioned JDBC read leaves the first and last ranges open, so keys
outside the guessed bounds are still read exactly once.  For an extract
already landed as Parquet the same ranges are plain filters on the split
column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, split_column: str,
              partitions: int, properties: dict | None = None) -> DataFrame:
    """Whole-table JDBC read split into ``partitions`` ranges of ``split_column``.

    Bounds come from one ``min``/``max`` query pushed to the database, so the
    ranges follow the data; every row is read once whatever the bounds.
    """
    props = dict(properties or {})
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi "
                                   f"FROM {table}) b", properties=props).first())
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=split_column, lowerBound=int(lo),
                           upperBound=int(hi) + 1, numPartitions=max(1, partitions),
                           properties=props)


def read_key_ranges(df: DataFrame, split_column: str, partitions: int) -> DataFrame:
    """A landed table read as ``partitions`` key-range partitions of ``split_column``.

    ``repartitionByRange`` samples the key to choose boundaries, so ranges
    hold similar row counts; no row is lost or repeated whatever the count.
    """
    return df.repartitionByRange(max(1, partitions), F.col(split_column))
