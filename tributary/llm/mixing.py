"""Mix the sources of a corpus to target weights, repeating none too often.

Every source is given a share of the mix by its weight, but no more than
``epochs`` times its own words.  What a capped source cannot take is shared again
among the others by weight, as water fills vessels, until none is above its cap.

A source's share is then taken from its documents in a seeded random order: as many
whole repetitions of each as fit, and one more of the first ones until the share is
full.  The last document taken so gives only its first words, so every source meets
its share to the word, whatever the lengths of its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.texts import col, saved

#: A word: what lies between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Slices of the random order; words are added up by slice first, so no task holds a whole source.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill(sources: DataFrame, total: float, epochs: float) -> DataFrame:
    """``sources`` (``size``, ``weight``) with ``target``: shares of ``total`` by weight, capped.

    Each round clamps the sources that the present level puts above ``epochs`` times
    their size, and shares what is left among the others.  A round reads one row of sums.
    """
    cap, level, clamped = epochs * F.col("size"), 0.0, -1
    while True:
        above = F.col("weight") * F.lit(level) >= cap
        row = sources.agg(F.count_if(above).alias("n"), F.sum(F.when(above, F.col("size"))).alias("size"),
                          F.sum(F.when(~above, F.col("weight"))).alias("weight")).first()
        if row["n"] == clamped or not row["weight"]:
            return sources.withColumn("target", F.when(above, cap).otherwise(F.col("weight") * F.lit(level)))
        clamped, level = row["n"], (total - epochs * (row["size"] or 0)) / row["weight"]


def _position(seed: int, key: str, text: str) -> Column:
    """A document's place in the random order; only fully repeated documents share one."""
    return F.xxhash64(F.lit(seed), col(key), col(text))


def plan_mix(docs: DataFrame, weights: DataFrame, share: float = 1.0, epochs: float = 2.0, seed: int = 0,
             key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How many words of each document a mix takes.

    ``weights`` has one row for each ``source`` (null is a source too) and its
    ``weight``; a source without one takes no part.  The mix has ``share`` times the
    words of all documents, or as many as the caps allow.  Columns: the key, ``size``,
    ``source_size``, ``target`` (words the source should give), ``taken`` and
    ``position``.  No document is taken more than ``epochs`` times, rounded up.
    Texts that are null or without words have size 0.
    """
    rows = saved(docs.select(col(key).alias("key"), col(source).alias("source"), word_count(col(text)).alias("size"),
                             _position(seed, key, text).alias("position")))
    given = weights.select(col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("size"))
    sources = saved(sizes.join(given, F.col("source").eqNullSafe(F.col("_source")), "left")
                    .select("source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    total = share * (sources.agg(F.sum("size")).first()[0] or 0)
    filled = fill(sources, total, epochs)
    whole = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0)
    filled = filled.select(F.col("source").alias("_source"), F.col("size").alias("source_size"), "target",
                           whole.alias("_whole"), (F.round("target") - whole * F.col("size")).alias("_rest"))

    # words before each document in its source's order: those of earlier slices, then those within the slice
    rows = rows.withColumn("slice", F.pmod("position", F.lit(SLICES)))
    earlier = rows.groupBy("source", "slice").agg(F.sum("size").alias("_sum")).withColumn(
        "_earlier", F.sum("_sum").over(Window.partitionBy("source").orderBy("slice")) - F.col("_sum"))
    earlier = earlier.join(filled, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("source").alias("_of"), F.col("slice").alias("_slice"), "source_size", "target", "_whole",
        (F.col("_rest") - F.col("_earlier")).alias("_left"))
    within = F.sum("size").over(Window.partitionBy("source", "slice").orderBy("position", "size")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    placed = rows.withColumn("_within", within).join(
        earlier, F.col("source").eqNullSafe(F.col("_of")) & (F.col("slice") == F.col("_slice")))
    more = F.greatest(F.lit(0), F.least("size", F.col("_left") - F.col("_within")))
    return placed.select(F.col("key").alias(key), "size", "source_size", "target",
                         (F.col("_whole") * F.col("size") + more).cast("long").alias("taken"), "position")


def mix_documents(docs: DataFrame, weights: DataFrame, share: float = 1.0, epochs: float = 2.0, seed: int = 0,
                  key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: each document once for each time it is taken, all columns kept.

    A repetition that is cut short holds its first words, joined by spaces.  Fully
    repeated documents are taken alike.  See :func:`plan_mix`.
    """
    plan = plan_mix(docs, weights, share, epochs, seed, key, text, source)
    plan = plan.where("taken > 0").groupBy("position").agg(F.max("size").alias("size"), F.max("taken").alias("taken"))
    taken = docs.alias("d").join(plan.alias("p"), _position(seed, key, text) == F.col("p.position")).select(
        F.struct("d.*").alias("doc"), F.struct("p.size", "p.taken").alias("plan"),
        F.explode(F.sequence(F.lit(1), F.ceil(F.col("p.taken") / F.col("p.size")).cast("int"))).alias("time"))
    whole, left = F.col("doc").getField(text), F.col("plan.taken") - (F.col("time") - 1) * F.col("plan.size")
    first = F.slice(F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)), F.lit(1), left.cast("int"))
    cut = F.when(left >= F.col("plan.size"), whole).otherwise(F.array_join(first, " "))
    return taken.select(*[(cut if c == text else F.col("doc").getField(c)).alias(c) for c in docs.columns])
