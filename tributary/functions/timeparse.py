"""Time columns: whole-second text, epoch milliseconds and tolerant purchase times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

WALL_CLOCK = "yyyy-MM-dd HH:mm:ss"
ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def purchase_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' or ISO 'yyyy-MM-ddTHH:mm:ssZ' as a UTC timestamp; else null."""
    return F.coalesce(F.try_to_timestamp(text, F.lit(WALL_CLOCK)),
                      F.try_to_timestamp(text, F.lit(ISO_UTC)))


def wall_clock_time(text: Column) -> Column:
    """Only 'yyyy-MM-dd HH:mm:ss' text as a timestamp; else null."""
    return F.try_to_timestamp(text, F.lit(WALL_CLOCK))


def format_time(df: DataFrame, cols: list[str]) -> DataFrame:
    """Timestamp columns rewritten as whole-second 'yyyy-MM-dd HH:mm:ss' text."""
    return df.select(*[F.date_format(c, WALL_CLOCK).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def millis_to_time(df: DataFrame, cols: list[str]) -> DataFrame:
    """Epoch-millisecond columns as timestamps."""
    return df.select(*[F.timestamp_millis(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def as_timestamp(c) -> Column:
    """A wall-clock (no zone) timestamp read as a session-zone timestamp."""
    return (F.col(c) if isinstance(c, str) else c).cast("timestamp")
