"""Plain lake tables: create, append by name or position, partitioned writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tributary.operators.versions import _exists


def create_plain_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty typed table at ``path`` if it is missing."""
    if not _exists(spark, f"{path}/_schema"):
        spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/_schema")


def plain_table_schema(spark: SparkSession, path: str) -> T.StructType:
    """The declared schema of the plain table at ``path``."""
    return spark.read.parquet(f"{path}/_schema").schema


def append_by_name(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Append ``df`` matching columns by name and casting to the table's types.

    Missing columns are written as nulls; extra columns are left out.
    """
    schema = plain_table_schema(spark, path)
    have = set(df.columns)
    cols = [(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    df.select(*cols).write.mode("append").parquet(f"{path}/data")


def insert_by_position(spark: SparkSession, df: DataFrame, path: str, columns: list[str]) -> None:
    """Append the selected ``columns`` into the table's columns by position."""
    schema = plain_table_schema(spark, path)
    if len(columns) != len(schema.fields):
        raise ValueError("column count differs from the table's")
    cols = [F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(columns, schema.fields)]
    df.select(*cols).write.mode("append").parquet(f"{path}/data")


def read_plain_table(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the plain table at ``path`` (empty, but typed, before the first append)."""
    schema = plain_table_schema(spark, path)
    if not _exists(spark, f"{path}/data"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/data")


def write_partitioned(df: DataFrame, path: str, by: list[str]) -> None:
    """Write one folder per value of ``by``, null and empty text included.

    The columns stay in the data; folders are named by ``<column>_folder``,
    which marks a value so that empty text differs from null.  Rebalancing
    gives each folder few files and splits a value with many rows over tasks.
    """
    placed = df.withColumns({f"{c}_folder": F.concat(F.lit("="), F.col(c).cast("string")) for c in by})
    folders = [f"{c}_folder" for c in by]
    placed.hint("rebalance", *[F.col(f) for f in folders]).write.mode("overwrite").partitionBy(*folders).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, values: dict | None = None) -> DataFrame:
    """Rows of a partitioned table; ``values`` of partition columns prune to their folders."""
    df = spark.read.schema(schema).parquet(path)
    for c, value in (values or {}).items():
        folder = F.concat(F.lit("="), F.lit(value).cast("string"))
        df = df.filter(F.col(c).eqNullSafe(F.lit(value)) & F.col(f"{c}_folder").eqNullSafe(folder))
    return df.select(*schema.fieldNames())
