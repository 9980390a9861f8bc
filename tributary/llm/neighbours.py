"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table projects the unit vectors on a few random directions and cuts every
projection into equal steps; the steps together name a cell.  A neighbour at a
typical distance falls into the cells around the query with a chance that the
normal distribution gives, so a query visits cells in the order of that chance
until it adds up to the target.  What all tables find is ranked by the exact
cosine.  A query that found too few rows, or only ones beyond the typical
distance, lies apart from the others and is compared with every row instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.texts import col, saved

#: Steps to either side of the query's own that a probe may take in one direction.
REACH = 2


@dataclass(frozen=True)
class HashTables:
    """Random directions and offsets of all tables, and how far neighbours lie."""

    dims: int
    distance: float
    tables: int = 2
    directions: int = 4
    width: float = 2.0  # a step's width, in standard deviations of a random projection
    seed: int = 11

    def place(self, table: int, unit: np.ndarray) -> np.ndarray:
        """Each vector's position along the table's directions, in steps."""
        random = np.random.default_rng((self.seed, table))
        axes = np.linalg.qr(random.normal(size=(self.dims, min(self.dims, self.directions))))[0]
        return unit @ axes * math.sqrt(self.dims) / self.width + random.random(axes.shape[1])

    @staticmethod
    def cells(table: int, steps: np.ndarray) -> np.ndarray:
        """One number for each cell: its steps and table, mixed."""
        mixed = np.full(steps.shape[:-1], table + 1, np.uint64)
        for i in range(steps.shape[-1]):
            mixed = (mixed ^ (steps[..., i].astype(np.int64) + 1000).astype(np.uint64)) \
                * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed.view(np.int64)

    def probes(self, table: int, unit: np.ndarray, recall: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, cell) of the cells to visit for each query vector, likeliest first."""
        place = self.place(table, unit)
        home = np.floor(place)
        n, k = place.shape
        spread = max(self.distance / self.width, 1e-6) * math.sqrt(2)
        edges = np.arange(-REACH, REACH + 2) - (place - home)[:, :, None]
        erf = np.vectorize(math.erf, otypes=[float])
        chance = np.diff(erf(edges / spread), axis=2) / 2
        joint = chance[:, 0]
        for i in range(1, k):
            joint = (joint[:, :, None] * chance[:, i, None, :]).reshape(n, -1)
        order = np.argsort(-joint, axis=1)
        upto = np.cumsum(np.take_along_axis(joint, order, 1), axis=1)
        target = 1 - (1 - recall) ** (1 / self.tables)
        visited = upto - np.take_along_axis(joint, order, 1) < target
        rows, at = np.nonzero(visited)
        shape = (2 * REACH + 1,) * k
        moves = np.stack(np.unravel_index(order[rows, at], shape), axis=1) - REACH
        return rows, self.cells(table, home[rows] + moves)


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit(vectors: DataFrame, neighbours: int, sample: int = 4000) -> HashTables | None:
    """Hash tables for ``(id, vector)`` rows, from the distances within up to ``sample`` of them.

    Neighbours in the whole table are nearer than in a sample, so the estimate
    errs towards visiting more cells.
    """
    lengths = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if not lengths:
        return None
    rows = vectors.where(F.size("vector") == lengths["n"]).orderBy(F.xxhash64("id"), "id").limit(sample)
    some = np.array([r["vector"] for r in rows.select("vector").collect()], float)
    some /= np.linalg.norm(some, axis=1)[:, None]
    near = np.sort(some[:500] @ some.T, axis=1)[:, ::-1][:, min(neighbours, len(some) - 1)]
    return HashTables(lengths["n"], float(np.sqrt(np.maximum(0, 2 - 2 * np.quantile(near, 0.1)))))


def _units(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    vectors = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(part.num_rows, -1)
    return vectors, vectors / np.linalg.norm(vectors, axis=1)[:, None]


def nearest(vectors: DataFrame, queries: Column, neighbours: int = 5, recall: float = 0.95,
            block: int = 20_000, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The nearest found rows of each query by cosine: ``query_id, rank, <key>, score``.

    ``queries`` is a condition that picks the query rows; all rows but the
    query's own are candidates, and a query has fewer than ``neighbours`` rows
    only where there are no more candidates.  Equal scores rank by key.  Null, zero and
    non-finite vectors, null keys, and vectors of another than the most common
    length take no part; of repeated keys one row does.  Cells of more than
    ``block`` rows are split, so no task holds a cell whole.
    """
    rows = vectors.where(usable(col(vector)) & col(key).isNotNull()).select(
        col(key).cast("long").alias("id"), col(vector).cast("array<double>").alias("vector"), queries.alias("asks"))
    rows = saved(rows.groupBy("id").agg(F.min_by("vector", F.xxhash64("vector")).alias("vector"),
                                        F.max("asks").alias("asks")))
    tables = fit(rows, neighbours)
    empty = "query_id long, rank int, id long, score double"
    if tables is None:
        return vectors.sparkSession.createDataFrame([], empty).withColumnRenamed("id", key)
    rows = rows.where(F.size("vector") == tables.dims)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for table in range(tables.tables):
                whole, unit = _units(part)
                cells = tables.cells(table, np.floor(tables.place(table, unit)))
                yield pa.RecordBatch.from_arrays([pa.array(cells), part.column(0), part.column(1)],
                                                 names=["cell", "id", "vector"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                for table in range(tables.tables):
                    at, cells = tables.probes(table, _units(part)[1], recall)
                    yield pa.RecordBatch.from_arrays([pa.array(cells), part.column(0).take(pa.array(at))],
                                                     names=["cell", "id"])

    asked = rows.where("asks").select("id", "vector")
    near = saved(_compared(rows.select("id", "vector").mapInArrow(index, "cell long, id long, vector array<double>"),
                           asked.mapInArrow(visit, "cell long, id long"), asked, neighbours, block))
    # cells were chosen for neighbours within the typical distance, so only those are known to be the nearest
    enough = near.where(F.col("score") >= 1 - tables.distance ** 2 / 2 - 1e-9) \
        .groupBy("query_id").count().where(F.col("count") >= neighbours)
    apart = saved(asked.join(enough, F.col("id") == F.col("query_id"), "leftanti").select("id", "vector"))
    whole = F.lit(0).cast("long").alias("cell")
    exact = _compared(rows.select(whole, "id", "vector"), apart.select(whole, "id"), apart, neighbours, block)
    return _ranked(near.unionAll(exact), neighbours).withColumnRenamed("id", key)


def _compared(indexed: DataFrame, visits: DataFrame, asked: DataFrame, neighbours: int, block: int) -> DataFrame:
    """``(query_id, rank, id, score)``: the best rows of ``indexed`` in the cells that each query visits."""
    sizes = saved(indexed.groupBy("cell").agg(F.ceil(F.count("*") / block).cast("int").alias("parts")))
    visits = visits.join(sizes, "cell") \
        .select("cell", "id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).join(asked, "id")
    both = indexed.join(sizes, "cell").select(
        "cell", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"), F.lit(1).alias("asks"),
        "id", "vector").unionAll(visits.select("cell", "part", F.lit(2).alias("asks"), "id", "vector"))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _best_pairs(batches, neighbours)

    return _ranked(both.repartition("cell", "part").sortWithinPartitions("cell", "part", "asks")
                   .mapInArrow(rank, "query_id long, id long, score double"), neighbours)


def _ranked(pairs: DataFrame, neighbours: int) -> DataFrame:
    """The best pairs of each query, repeated ones taken once."""
    # the order ignores differences that only rounding makes
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 12)), "id")
    return pairs.groupBy("query_id", "id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours) \
        .select("query_id", "rank", "id", "score")


def _best_pairs(batches: Iterator[pa.RecordBatch], neighbours: int) -> Iterator[pa.RecordBatch]:
    """The best rows of each cell part for each of its queries; rows come before queries."""
    at, held = None, []
    ids = unit = None
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    waiting = 0

    def flush() -> pa.RecordBatch:
        query, row, score = (np.concatenate(x) for x in zip(*found, strict=True))
        # of all cells seen so far, only a query's best rows matter
        _, first = np.unique(np.stack([query, row]), axis=1, return_index=True)
        query, row, score = query[first], row[first], score[first]
        order = np.lexsort((row, -np.round(score, 12), query))
        query, row, score = query[order], row[order], score[order]
        starts = np.flatnonzero(np.diff(query, prepend=query[0] - 1))
        place = np.arange(len(query)) - np.repeat(starts, np.diff(np.append(starts, len(query))))
        best = place < neighbours
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(x[best]) for x in (query, row, score)],
                                          names=["query_id", "id", "score"])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)])
        cuts = [0, *(np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1), batch.num_rows]
        for low, high in zip(cuts, cuts[1:], strict=False):
            part = batch.slice(low, high - low)
            cell, asks = tuple(keys[:2, low]), keys[2, low]
            if cell != at:
                at, held, ids = cell, [], None
            if asks == 1:
                held.append(part)
                continue
            if ids is None:
                ids = np.concatenate([p.column(3).to_numpy() for p in held])
                unit = np.concatenate([_units(p.select(["id", "vector"]))[1] for p in held])
            for start in range(0, part.num_rows, 500):
                some = part.slice(start, 500)
                query, mine = some.column(3).to_numpy(), _units(some.select(["id", "vector"]))[1]
                score = np.round(mine @ unit.T, 12)
                score[query[:, None] == ids[None, :]] = -2
                k = min(neighbours, len(ids))
                # all rows as good as the k-th, so that the smallest keys win a tie
                least = np.partition(score, len(ids) - k, axis=1)[:, len(ids) - k]
                a, b = np.nonzero((score >= least[:, None]) & (score > -2))
                order = np.lexsort((ids[b], -score[a, b], a))
                a, b = a[order], b[order]
                starts = np.searchsorted(a, a)
                keep = np.arange(len(a)) - starts < k
                a, b = a[keep], b[keep]
                if len(a):  # a query may be alone in its cell
                    found.append((query[a], ids[b], (mine[a] * unit[b]).sum(axis=1)))
                waiting += len(a)
            if waiting > 500_000:
                yield flush()
                waiting = 0
    if found:
        yield flush()
