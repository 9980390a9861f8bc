"""Order-dependent work within a key that stays balanced when one key is hot.

A window partitioned by key sends every row of a key to one task, so a key
holding a third of the rows becomes a third of the job on one core.  These
helpers range-partition the rows on the order column and run the window per
(key, range).  A range, or slice, holds a contiguous run of a key's rows, so
only its edges need outside values; those come from a summary of one row per
(key, slice).  There are as many slices as shuffle partitions, so a hot key's
share of one task shrinks as the cluster's setting grows with the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from tributary.session import checkpointed

SLICE = "_slice"


def with_slices(df: DataFrame, order: str, slices: int | None = None) -> DataFrame:
    """Add the order-range slice of each row; by default as many slices as shuffle partitions.

    The result is checkpointed, as a row's slice must stay the same wherever it is read.
    """
    count = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checkpointed(df.repartitionByRange(count, F.col(order)).withColumn(SLICE, F.spark_partition_id()))


def _join_slices(df: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with its slices' summary; null keys match each other as they do in a window."""
    by = [*keys, SLICE]
    renamed = summary.select(*[F.col(c).alias(f"_s_{c}") if c in by else F.col(c) for c in summary.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in by]
    return df.join(renamed, reduce(lambda a, b: a & b, same), "left").drop(*[f"_s_{c}" for c in by])


def with_neighbors(df: DataFrame, keys: list[str], order: str, carry: list[str],
                   slices: int | None = None) -> DataFrame:
    """Add ``_prev`` and ``_next``: structs of (order, *carry) of the adjacent rows in the key.

    Equivalent to ``lag``/``lead`` over ``Window.partitionBy(keys).orderBy(order)``
    (order values are expected to be unique within a key), without putting a
    hot key in one task.
    """
    df = with_slices(df, order, slices)
    item = F.struct(F.col(order).alias("o"), *[F.col(c) for c in carry])
    w = Window.partitionBy(*keys, SLICE).orderBy(order)
    df = df.withColumn("_prev", F.lag(item).over(w)).withColumn("_next", F.lead(item).over(w))
    summary = (df.groupBy(*keys, SLICE)
               .agg(F.min_by(item, F.col(order)).alias("_first"),
                    F.max_by(item, F.col(order)).alias("_last")))
    ws = Window.partitionBy(*keys).orderBy(SLICE)
    summary = summary.select(*keys, SLICE, F.lead("_first").over(ws).alias("_after"),
                             F.lag("_last").over(ws).alias("_before"))
    edge_cond = F.col("_prev").isNull() | F.col("_next").isNull()
    inner = df.filter(~edge_cond)
    edge = (_join_slices(df.filter(edge_cond), summary, keys)
            .withColumn("_prev", F.coalesce("_prev", "_before"))
            .withColumn("_next", F.coalesce("_next", "_after"))
            .drop("_before", "_after"))
    return inner.unionByName(edge).drop(SLICE)


def with_prior_max(df: DataFrame, keys: list[str], order: str, value: str,
                   slices: int | None = None) -> DataFrame:
    """Add ``_prior_max``: the largest ``value`` among the key's rows with a smaller ``order``.

    A running max per (key, slice) plus the max of all earlier slices of the
    key, taken from a per-slice summary.
    """
    df = with_slices(df, order, slices)
    w = (Window.partitionBy(*keys, SLICE).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn("_local_max", F.max(value).over(w))
    summary = df.groupBy(*keys, SLICE).agg(F.max(value).alias("_slice_max"))
    ws = (Window.partitionBy(*keys).orderBy(SLICE)
          .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(*keys, SLICE, F.max("_slice_max").over(ws).alias("_earlier_max"))
    out = _join_slices(df, summary, keys)
    return out.withColumn("_prior_max", F.greatest("_local_max", "_earlier_max")).drop(
        "_local_max", "_earlier_max", SLICE)


def with_position(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in the global order of ``order``.

    ``order`` must be a total order.  Rows are range-partitioned on it, then
    numbered within their range; each range's offset is the row count of the
    ranges before it, from a summary of one row per range (a size bounded by
    the partition count, so it is broadcast).  No task holds all rows.
    """
    tagged = checkpointed(df.repartitionByRange(*[F.col(c) for c in order])
                          .withColumn("_range", F.spark_partition_id()))
    local = tagged.withColumn("_i", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_base") + F.col("_i")).cast("bigint"))
            .drop("_range", "_i", "_base"))
