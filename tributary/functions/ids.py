"""Row ids and processing-time tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def uuid_text(hex32: Column) -> Column:
    """32 hex characters laid out as 8-4-4-4-12."""
    return F.concat_ws("-", F.substring(hex32, 1, 8), F.substring(hex32, 9, 4),
                       F.substring(hex32, 13, 4), F.substring(hex32, 17, 4),
                       F.substring(hex32, 21, 12))


def stable_row_id(*cols: str) -> Column:
    """A UUID-shaped id derived only from ``cols``: the same record gets the same id in every run.

    The columns are serialised as one JSON object before hashing, so distinct
    values can never run together into the same text.
    """
    return uuid_text(F.md5(F.to_json(F.struct(*[F.col(c) for c in cols]))))


def with_row_key(df: DataFrame, from_cols: list[str] | None = None) -> DataFrame:
    """Add ``row_id``: a fresh UUID, or a stable one derived from ``from_cols``."""
    rid = stable_row_id(*from_cols) if from_cols else F.expr("uuid()")
    return df.withColumn("row_id", rid)


def with_ingest_time(df: DataFrame) -> DataFrame:
    """Add ``ingest_time``: the processing time, one value per query or micro-batch."""
    return df.withColumn("ingest_time", F.current_timestamp())
