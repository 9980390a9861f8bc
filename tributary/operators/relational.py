"""General DataFrame building blocks: projection, keyed latest, sorting, JSON decode, quality splits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tributary.functions.jsontypes import typed_json


def project(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and rename columns, nested fields included: ``{"cust_id": "after.cust_id"}``."""
    return df.select(*[F.col(path).alias(alias) for alias, path in columns.items()])


def expand_struct(df: DataFrame, path: str, keep: list[str] | None = None) -> DataFrame:
    """Turn a struct's fields into columns (``select("path.*")``), keeping ``keep`` beside them."""
    return df.select(*(keep or []), f"{path}.*")


def sort_rows(df: DataFrame, by: list[str]) -> DataFrame:
    """Global ascending sort (a range-partitioned sort, not one task)."""
    return df.orderBy(*by)


def limit_rows(df: DataFrame, n: int, order: list[str] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` by ``order`` (a distributed top-k)."""
    return (df.orderBy(*order) if order else df).limit(n)


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``order``; null keys form one group.

    ``max_by`` over a struct of the row combines partially on every task, so
    a hot key is reduced to one row per task before the shuffle.
    """
    rest = [c for c in df.columns if c not in key]
    best = F.max_by(F.struct(*rest), F.struct(*order))
    return df.groupBy(*key).agg(best.alias("_w")).select(*key, "_w.*")


def decode_json(records: DataFrame, schema: T.StructType, column: str = "value",
                keep: list[str] | None = None) -> DataFrame:
    """Bytes or text to typed columns: exact field names; values that cannot take a type are null."""
    parsed = records.select(*(keep or []), typed_json(F.col(column).cast("string"), schema).alias("_j"))
    return parsed.select(*(keep or []), *[F.col("_j").getField(f.name).alias(f.name) for f in schema.fields])


def split_corrupt(records: DataFrame, schema: T.StructType, column: str = "value",
                  keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(good, bad): typed rows, and the raw text of values that are not objects or hold a field
    that cannot take its declared type.  One parse feeds both sides."""
    text = F.col(column).cast("string")
    df = records.select(*(keep or []), text.alias("_text"), typed_json(text, schema, fits="_fits").alias("_j"))
    ok = F.coalesce(F.col("_j._fits"), F.lit(False))
    good = df.filter(ok).select(*(keep or []), *[F.col("_j").getField(f.name).alias(f.name) for f in schema.fields])
    bad = df.filter(~ok).select(*(keep or []), F.col("_text").alias("bad_text"))
    return good, bad


def check_constraints(df: DataFrame, key: str, not_null: list[str] | None = None,
                      max_len: Mapping[str, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """(good, bad) under a source table's rules: key present and unique, NOT NULL columns, lengths.

    Bad rows carry ``reasons``, a sorted list of codes.  Key uniqueness is a
    count per key joined back, so a hot key is counted partially per task.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    j = df.join(counts, key, "left")
    codes: list[Column] = [F.when(F.col(key).isNull(), F.lit("null_key")),
                           F.when(F.col("_n") > 1, F.lit("duplicate_key"))]
    codes += [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in (not_null or [])]
    codes += [F.when(F.char_length(c) > n, F.lit(f"too_long:{c}")) for c, n in (max_len or {}).items()]
    j = j.withColumn("reasons", F.array_sort(F.filter(F.array(*codes), lambda x: x.isNotNull()))).drop("_n")
    return (j.filter(F.size("reasons") == 0).drop("reasons"), j.filter(F.size("reasons") > 0))


def join_fanout(dim: DataFrame, facts: DataFrame, key: str, other_rows: int, limit: int) -> DataFrame:
    """First ``limit`` rows of (dim join facts) repeated once per row of an unconstrained relation.

    The product is never built: any ``limit`` rows of it are report rows, so up
    to ``limit`` report rows are each repeated ``min(other_rows, limit)`` times.
    """
    report = dim.join(facts, key, "inner").limit(limit)
    copies = min(other_rows, limit)
    return (report.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.lit(copies))))
            .drop("_copy").limit(limit))


def evolve_schema(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union by name where columns added upstream appear and older rows read null."""
    return current.unionByName(incoming, allowMissingColumns=True)


def first_rows(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row with the smallest ``order`` (``min_by``, combined partially)."""
    rest = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("_w")).select(*keys, "_w.*")


__all__ = ["check_constraints", "decode_json", "evolve_schema", "expand_struct", "first_rows",
           "join_fanout", "latest_per_key", "limit_rows", "project", "sort_rows", "split_corrupt"]
