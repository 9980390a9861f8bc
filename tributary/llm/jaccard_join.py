"""Similar documents by word n-grams: a chosen-path similarity join.

A document's set is its distinct runs of five words.  Two documents are linked
if the Jaccard similarity of their sets is at least 0.8.

1. Equal texts form one class, so only distinct texts are compared.
2. Chosen path: a bucket of sets is split by shared members drawn at random
   (each set stands for itself by 64 such draws).  Buckets of one set end
   there, small ones are compared by brute force and large ones split again.
   As many runs start at the root as the target recall asks for.
3. Buckets only tell which texts may belong together.  Within each candidate
   group every pair is then compared exactly, in blocks of bounded size, and
   the links are counted where they are found; no list of pairs is written.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tributary.llm.components import connected_components
from tributary.llm.texts import col, filter_texts, free_name, grouped, map_texts, saved

WORDS = re.compile(r"\w+")
DRAWS = 64
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(7).integers(0, 2**63, (DRAWS, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str, width: int = 5) -> np.ndarray:
    """64-bit hashes of the runs of ``width`` lower-case words; a shorter text is one run."""
    words = WORDS.findall(text.lower())
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    n = len(words) - width + 1
    runs = np.full(n, width, np.uint64)
    for k in range(width):
        runs = (runs ^ hashed[k:k + n]) * _MIX
        runs ^= runs >> np.uint64(31)
    return runs


def draws(runs: np.ndarray) -> bytes:
    """The set's member drawn by each of 64 random orders, as 32-bit values."""
    least = np.full(DRAWS, np.iinfo(np.uint64).max)
    for i in range(0, len(runs), 1 << 14):
        mixed = runs[None, i:i + (1 << 14)] * _SEEDS
        mixed ^= mixed >> np.uint64(32)
        least = np.minimum(least, (mixed * _MIX).min(axis=1))
    return (least >> np.uint64(32)).astype("<u4").tobytes()


def _classes(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """One row for each distinct text that has words: its digest, draws, size and smallest key."""
    def compute(texts: list[str]) -> list[pa.Array]:
        sets = [shingles(t, width) for t in texts]
        return [pa.array([draws(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([len(s) for s in sets], pa.int64())]

    rows = map_texts(docs.select(col(key).alias("id"), F.unhex(F.md5(col(text))).alias("same"),
                                 col(text).alias("text")),
                     "text", [StructField("drawn", BinaryType()), StructField("size", LongType())],
                     compute, keep=["id", "same"]).where("drawn is not null")
    return rows.groupBy("same", "id").agg(F.count("*").alias("n"), F.first("drawn").alias("drawn"),
                                          F.first("size").alias("size")) \
        .groupBy("same").agg(F.sum("n").alias("copies"), F.first("drawn").alias("drawn"),
                             F.first("size").alias("size"),
                             F.min(F.struct(F.col("id").isNull().alias("none"), "id", "n")).alias("first"))


def _branches(path: Column, level: int, drawn: Column, positions: list[Column]) -> Column:
    """A set's children of one bucket: the bucket's path, extended by each drawn member."""
    return F.explode(F.array(*[
        F.xxhash64(path, F.lit(level), p, F.substring(drawn, p * 4 + 1, 4)) for p in positions]))


def _same_share(a: str, b: str) -> Column:
    """Share of equal draws, which estimates the Jaccard similarity."""
    return F.expr(f"aggregate(sequence(0, {DRAWS - 1}), 0, (n, i) -> n + "
                  f"int(substring({a}, i * 4 + 1, 4) = substring({b}, i * 4 + 1, 4)))") / DRAWS


def _candidate_edges(classes: DataFrame, threshold: float, recall: float, bucket: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all texts which may be similar."""
    # a pair at the threshold survives two branches with this chance at any depth
    found = 1.0
    for _ in range(50):
        found = 1 - (1 - threshold * found) ** 2
    runs = max(1, math.ceil(math.log(1 - recall) / math.log(1 - found)))
    loose = threshold - 0.25
    sets = classes.select("same", "drawn")
    frontier = sets.select("same", _branches(F.lit(0), 0, F.col("drawn"),
                                             [F.lit(i) for i in range(2 * runs)]).alias("path"))
    leaves, edges, level = [], [], 0
    while True:
        sizes = frontier.groupBy("path").agg(F.count("*").alias("n"), F.min("same").alias("pivot")) \
            .where("n > 1")
        sized = saved(frontier.join(sizes, "path"))
        leaves.append(sized.where(F.col("n") <= bucket).select("path", "same"))
        large = sized.where(F.col("n") > bucket)
        if large.isEmpty():
            break
        level += 1
        # texts close to the bucket's pivot leave: the pivot stands for them from here on
        near = large.join(sets, "same").join(
            sets.select(F.col("same").alias("pivot"), F.col("drawn").alias("pivot_drawn")), "pivot") \
            .withColumn("alike", _same_share("drawn", "pivot_drawn"))
        near = saved(near.select("path", "same", "pivot", "drawn", "alike"))
        edges.append(near.where((F.col("alike") >= loose) & (F.col("same") != F.col("pivot")))
                     .select(F.col("same").alias("a"), F.col("pivot").alias("b")))
        frontier = near.where((F.col("alike") < 0.85) | (F.col("same") == F.col("pivot"))).select(
            "same", _branches(F.col("path"), level, F.col("drawn"), [
                F.pmod(F.xxhash64("path", F.lit(i)), F.lit(DRAWS // 2)).cast("int") + i * DRAWS // 2
                for i in (0, 1)]).alias("path"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, 1):
            drawn = np.frombuffer(b"".join(r[2] for r in rows), "<u4").reshape(-1, DRAWS)
            same = np.zeros((len(rows), len(rows)), np.int16)
            for column in drawn.T:
                same += column[:, None] == column[None, :]
            label = _labels(same >= loose * DRAWS)
            far = np.flatnonzero(label != np.arange(len(rows)))
            yield pa.RecordBatch.from_arrays([pa.array([rows[i][1] for i in far], pa.binary()),
                                              pa.array([rows[label[i]][1] for i in far], pa.binary())],
                                             names=["a", "b"])

    edges.append(reduce(DataFrame.unionAll, leaves).join(sets, "same").select("path", "same", "drawn")
                 .repartition("path").sortWithinPartitions("path", "same")
                 .mapInArrow(compare, "a binary, b binary"))
    return reduce(DataFrame.unionAll, edges)


def _labels(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest row it is connected to."""
    n = len(linked)
    label = np.arange(n, dtype=np.int32)
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], np.int32(n)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common members of every two sets."""
    n = len(sets)
    if n == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]], float)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, member, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    column = np.cumsum(common) - 1
    held = common[member]
    owner, member = owner[held], column[member[held]]
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    total, width = np.zeros((n, n), np.float32), 4096
    for start in range(0, int(common.sum()), width):
        low, high = np.searchsorted(member, (start, start + width))
        part = np.zeros((n, min(width, int(common.sum()) - start)), np.float32)
        part[owner[low:high], member[low:high] - start] = 1
        total += part @ part.T
    total[np.arange(n), np.arange(n)] = [len(s) for s in sets]
    return total


def _exact_links(docs: DataFrame, classes: DataFrame, groups: DataFrame, key: str, text: str,
                 width: int, threshold: float, block_texts: int, block_runs: int) -> DataFrame:
    """``(same, linked, low, split)``: weighted links and smallest linked text, by pair of blocks."""
    members = groups.select(F.col("node").alias("same"), "root").join(classes, "same")
    sizes = members.groupBy("root").agg(F.greatest(
        F.ceil(F.count("*") / block_texts), F.ceil(F.sum("size") / block_runs)).cast("int").alias("blocks"))
    members = members.join(sizes, "root").select(
        "root", "same", "copies", "blocks", F.col("first.id").alias("id"),
        F.pmod(F.xxhash64("same"), F.col("blocks")).cast("int").alias("block"))
    texts = docs.select(col(key).alias("_id"), F.unhex(F.md5(col(text))).alias("_same"),
                        col(text).alias("text"))
    rows = members.join(texts, (F.col("same") == F.col("_same")) & F.col("id").eqNullSafe(F.col("_id"))) \
        .drop("_id", "_same", "id") \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                "same", "block", "copies", F.col("blocks") > 1, "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(_with_sets(batches, width), 3):
            one = [r for k, r in enumerate(group) if not k or r[3] != group[k - 1][3]]  # repeated rows
            if len(one) > 1:
                sets = [r[7] for r in one]
                shared = _shared_counts(sets)
                size = np.array([len(s) for s in sets])
                linked = shared >= threshold * (size[:, None] + size[None, :] - shared) - 1e-6
                if one[0][1] != one[0][2]:
                    side = np.array([r[4] for r in one])
                    linked &= side[:, None] != side[None, :]
                np.fill_diagonal(linked, False)
                weights = np.array([r[5] for r in one], np.int64)
                links, label = linked @ weights, _labels(linked)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[3] for r in one], pa.binary()), pa.array(links, pa.int64()),
                     pa.array([one[k][3] for k in label], pa.binary()),
                     pa.array([r[6] for r in one], pa.bool_())], names=["same", "linked", "low", "split"])

    return rows.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j", "same") \
        .mapInArrow(count, "same binary, linked long, low binary, split boolean")


def _with_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Batches of single rows whose last column, the text, has become its set of runs."""
    class Row:
        def __init__(self, values):
            self.columns = values

    class Cell(list):
        def to_pylist(self):
            return self

    for batch in batches:
        for i in range(batch.num_rows):
            values = [c[i].as_py() for c in batch.columns]
            values[-1] = np.unique(shingles(values[-1], width))
            yield Row([Cell([v]) for v in values])


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                  threshold: float = 0.8, recall: float = 0.999, bucket: int = 4096,
                  block_texts: int = 1000, block_runs: int = 400_000) -> DataFrame:
    """One row for each distinct text with words: its group and its links.

    Columns: ``same`` (digest of the text), ``copies`` (rows with it), ``linked``
    (rows with another text that are similar to it), ``root`` (the same for all
    texts of a group) and ``first`` (smallest key, and how many rows have it).
    Texts without words are similar to nothing and have no row.
    """
    classes = saved(_classes(docs, key, text, width))
    groups = connected_components(_candidate_edges(classes, threshold, recall, bucket))
    links = saved(_exact_links(docs, classes, groups, key, text, width, threshold,
                                      block_texts, block_runs))
    # a group compared in one block has its final roots, others still join across blocks
    roots = links.where("not split").select("same", F.col("low").alias("root")).unionAll(
        connected_components(links.where("split").select(F.col("same").alias("a"), F.col("low").alias("b"))))
    counts = links.groupBy("same").agg(F.sum("linked").alias("linked"))
    return classes.select("same", "copies", "first").join(counts, "same", "left") \
        .join(roots, "same", "left") \
        .select("same", "copies", F.coalesce("linked", F.lit(0)).alias("linked"),
                F.coalesce("root", "same").alias("root"), "first")


def link_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``(key, class_id, n_links)`` for every row of ``docs``.

    ``class_id`` is the smallest key of all documents connected by links, and
    ``n_links`` counts the other documents similar to this one, equal texts
    included.  Null, empty and wordless texts have no links and are a class of
    their own.
    """
    found = saved(similar_texts(docs, key, text, **options))
    lowest = found.groupBy("root").agg(F.min("first.id").alias("class_id"))
    known = found.join(lowest, "root").select(
        "same", "class_id", (F.col("copies") - 1 + F.col("linked")).alias("n_links"))
    return docs.select(col(key).alias("_id"), F.unhex(F.md5(col(text))).alias("same")) \
        .join(known, "same", "left") \
        .select(F.col("_id").alias(key), F.coalesce("class_id", "_id").alias("class_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of similar documents, that with the smallest key.

    Texts without words all stay.
    """
    found = similar_texts(docs, key, text, **options)
    id_, same, n, digest = (free_name(docs, name) for name in ("_id", "_same", "_n", "_digest"))
    kept = saved(found.groupBy("root").agg(F.min(F.struct("first.none", "first.id", "same", "first.n"))
                                                  .alias("kept")).select("kept.*")) \
        .select(F.col("id").alias(id_), F.col("same").alias(same), F.col("n").alias(n))
    # what a word is, is decided as for the sets; a text with one of these characters surely has one
    wordless = filter_texts(docs.where(F.coalesce(~col(text).rlike("[A-Za-z0-9]"), F.lit(True))), text,
                            lambda texts: [not WORDS.search(t.lower()) for t in texts])
    marked = docs.withColumn(digest, F.unhex(F.md5(col(text))))

    def chosen(which: DataFrame) -> DataFrame:
        return marked.join(which, (F.col(digest) == F.col(same)) & col(key).eqNullSafe(F.col(id_)),
                           "leftsemi")

    once = chosen(kept.where(F.col(n) == 1)).drop(digest)
    again = chosen(kept.where(F.col(n) > 1)).dropDuplicates([digest]).drop(digest)
    return once.unionAll(again).unionAll(wordless)
