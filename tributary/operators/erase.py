"""Take the rows of given keys out of tables for good, whatever write they came with."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def erase_rows(rows: DataFrame, path: str, part: str, key: str, keys: DataFrame) -> None:
    """Rewrite the folders of the table at ``path`` that hold ``keys``, without their rows.

    ``rows`` are all rows of the table, with the column ``part`` that names their
    folder; one scan of this column and the key finds the folders.  Rows with a null
    key stay.  Spark stages a dynamic overwrite and replaces the folders only after
    every kept row is written, so a write that fails before changes nothing, and any
    run can be repeated.
    """
    spark = rows.sparkSession
    erased = F.col("_erased").isNotNull()
    marked = rows.select(part, key).join(keys.select(key, F.lit(True).alias("_erased")), key, "left")
    # one row for each write that holds a key
    held = marked.groupBy(part).agg(F.max(erased).alias("hit"), F.max(~erased).alias("kept")).filter("hit").collect()
    filled = [r[part] for r in held if r["kept"]]
    if filled:
        (rows.filter(F.col(part).isin(*filled)).join(keys, key, "left_anti").select(*rows.columns)
         .hint("rebalance", part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(part).parquet(path))
    empty = spark.createDataFrame([], rows.drop(part).schema)
    for folder in (r[part] for r in held if not r["kept"]):
        empty.write.mode("overwrite").parquet(f"{path}/{part}={folder}")
