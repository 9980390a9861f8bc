"""Reading the named input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """The Parquet file of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir``, read as Parquet (filters and columns push down)."""
    return spark.read.parquet(table_path(data_dir, name))


def json_view(spark: SparkSession, name: str, path: str, schema=None) -> DataFrame:
    """Expose a JSON-lines file to SQL as the temp view ``name``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    df.createOrReplaceTempView(name)
    return df


def read_json(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """JSON lines; with no schema, Spark infers nullable columns sorted by name."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
