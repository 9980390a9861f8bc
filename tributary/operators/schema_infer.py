"""Schema discovery over JSON documents, as field paths and types.

Documents are parsed to variants and walked one nesting level per step: an
object's members become ``parent.name`` and an array's elements
``parent[]``.  Beside that text the steps are kept as a list (null for an array's
elements), so names may hold dots and brackets.  Every occurrence contributes its JSON kind; kinds merge per
path the way JSON schema inference does:

* only nulls -> string; a string mixed with anything else -> string;
* numbers take the widest kind: double over decimal(p,0) over bigint, where
  fractions and exponent numbers are double and integers beyond 64 bits are
  decimal(p,0) with p their digit count;
* objects -> struct, arrays -> array, booleans -> boolean; other mixes -> string.

The walk is distributed; only the per-path summary (bounded by the number of
distinct paths, not by the data) is brought to the driver to build a
reusable ``StructType``.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F, types as T


def _kind(v):
    t = F.schema_of_variant(v)
    base = F.regexp_extract(t, r"^([A-Z]+)", 1)
    prec = F.regexp_extract(t, r"^DECIMAL\((\d+),", 1)
    scale = F.regexp_extract(t, r"^DECIMAL\(\d+,(\d+)\)", 1)
    # A variant keeps integers within 64 bits as BIGINT; any other decimal came
    # from a fraction, unless it is a wider integer (scale 0 and 19+ digits).
    big_int = (base == "DECIMAL") & (scale == "0") & (prec.cast("int") >= 19)
    kind = (F.when(big_int, F.lit("bigdecimal"))
            .when(base == "DECIMAL", F.lit("double"))
            .otherwise(F.lower(base)))
    return kind, F.when(big_int, prec.cast("int"))


def _children(frontier: DataFrame) -> DataFrame:
    """One level down: an object's members add their name to the steps, an array's elements a null."""
    members = F.transform(
        F.map_entries(F.variant_get("val", "$", "map<string,variant>")),
        lambda e: F.struct(F.concat("steps", F.array(e["key"])).alias("p"), e["value"].alias("c")))
    elements = F.transform(F.variant_get("val", "$", "array<variant>"),
                           lambda x: F.struct(F.concat("steps", F.array(F.lit(None).cast("string"))).alias("p"),
                                              x.alias("c")))
    entries = F.when(F.col("kind") == "object", members).otherwise(elements)
    kids = frontier.select("_id", F.explode(entries).alias("e"))
    kind, digits = _kind(F.col("e.c"))
    return kids.select("_id", F.col("e.p").alias("steps"), F.col("e.c").alias("val"),
                       kind.alias("kind"), digits.alias("digits"))


def _level_summary(children: DataFrame, count_docs: bool) -> DataFrame:
    aggs = [F.collect_set("kind").alias("kinds"), F.max("digits").alias("digits")]
    if count_docs:
        aggs.append(F.countDistinct("_id").alias("lines_with_field"))
    return children.groupBy("steps").agg(*aggs)


def infer_paths(docs: DataFrame, id_col: str, doc_col: str, count_docs: bool = False) -> DataFrame:
    """Per field path of the variant documents: its merged type and, optionally, documents holding it.

    Each nesting level is one ``explode`` of the level above, aggregated on
    its own: a path's depth is fixed, so every occurrence of a path sits on
    one level and per-level results are final.  The per-path summary is
    bounded by the schema, not the data, so it is gathered and the cached
    levels are released.
    """
    spark = docs.sparkSession
    frontier = docs.select(F.col(id_col).alias("_id"), F.array().cast("array<string>").alias("steps"),
                           F.col(doc_col).alias("val"), F.lit("object").alias("kind"))
    cached, rows = [], []
    try:
        while True:
            children = _children(frontier).persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(children)
            rows.extend(merge_kinds(_level_summary(children, count_docs), count_docs).collect())
            frontier = children.filter(F.col("kind").isin("object", "array")).select("_id", "steps", "val", "kind")
            if frontier.isEmpty():
                break
    finally:
        for c in cached:
            c.unpersist()
    schema = "path string, steps array<string>, type string" + (", lines_with_field bigint" if count_docs else "")
    return spark.createDataFrame([(path_text(r["steps"]), *r) for r in rows], schema)


def path_text(steps: list[str | None]) -> str:
    """Steps as text: names after dots, ``[]`` for an array's elements."""
    return "".join("[]" if step is None else f".{step}" for step in steps).removeprefix(".")


def merge_kinds(g: DataFrame, count_docs: bool = False) -> DataFrame:
    """Per path: the merged type name from its set of kinds (and the document count, if present)."""
    kinds = F.array_remove(F.col("kinds"), "void")
    nums = F.array(F.lit("bigint"), F.lit("bigdecimal"), F.lit("double"))
    all_num = F.size(F.array_except(kinds, nums)) == 0

    def only(k):
        return (F.size(kinds) == 1) & F.array_contains(kinds, k)

    t = (F.when(F.size(kinds) == 0, F.lit("string"))
         .when(F.array_contains(kinds, F.lit("string")), F.lit("string"))
         .when(all_num & F.array_contains(kinds, F.lit("double")), F.lit("double"))
         .when(all_num & F.array_contains(kinds, "bigdecimal"),
               F.concat(F.lit("decimal("), F.col("digits").cast("string"), F.lit(",0)")))
         .when(all_num, F.lit("bigint"))
         .when(only("object"), F.lit("struct"))
         .when(only("array"), F.lit("array"))
         .when(only("boolean"), F.lit("boolean"))
         .otherwise(F.lit("string")))
    cols = ["steps", t.alias("type")] + (["lines_with_field"] if count_docs else [])
    return g.select(*cols)


def _steps(row) -> tuple[str | None, ...]:
    if "steps" in row:
        return tuple(row["steps"])
    named = [(part.rstrip("[]"), part.count("[]")) for part in row["path"].split(".")]
    return tuple(step for name, arrays in named for step in (name, *[None] * arrays))


def paths_to_struct(rows: list) -> T.StructType:
    """Build a StructType from rows with ``steps`` and ``type``.

    Rows may have a ``path`` instead, as text, if no name holds a dot or brackets.
    """
    types = {_steps(r): r["type"] for r in rows}
    below: dict[tuple, list[str]] = {}
    for steps in types:
        if steps[-1] is not None:
            below.setdefault(steps[:-1], []).append(steps[-1])

    def build(steps: tuple) -> T.StructType:
        return T.StructType([T.StructField(name, node((*steps, name))) for name in sorted(below.get(steps, []))])

    def node(steps: tuple) -> T.DataType:
        t = types[steps]
        if t == "struct":
            return build(steps)
        if t == "array":
            return T.ArrayType(node((*steps, None)) if (*steps, None) in types else T.StringType())
        return _SIMPLE.get(t) or _decimal(t)

    return build(())


_SIMPLE = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType(),
           "boolean": T.BooleanType()}


def _decimal(t: str) -> T.DataType:
    digits = int(t[len("decimal("):].split(",")[0])
    return T.DecimalType(min(digits, 38), 0)


def round_trip(schema: T.StructType) -> T.StructType:
    """The schema after a JSON round trip (what a later job reloads)."""
    return T.StructType.fromJson(json.loads(schema.json()))
