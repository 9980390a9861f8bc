"""Which tokens of two tokenizers stand for the same text.

Both tokenizers cut the same bytes.  All tokens of both are sorted by where they
start; a group ends where the next token starts at or after every end so far.  So
a group is the shortest stretch of text that both tokenizers cut out, and each of
its tokens of one side is linked to each of the other side.

A pair of ids counts once for each document that links it.  The commonest partner
of an id, over the whole corpus, is its best match in the other vocabulary.

Encodings of both sides never run from a word into the space before the next, so
stretches between such places are aligned once and then known.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece
import tiktoken
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField
from tokenizers import Tokenizer

from tributary.llm.bpe import SPACE, byte_letters
from tributary.llm.token_counts import SPLIT
from tributary.llm.texts import col, map_texts, slices, worker_state
from tributary.session import new_run_dir

#: From a space up to the next space that follows another character.
STRETCH = re.compile(f" [{SPACE}]*+[^{SPACE}]*+(?:[{SPACE.replace(' ', '')}][{SPACE}]*+[^{SPACE}]*+)*+")
#: Characters from which on a stretch is long.
LONG = 10_000
#: Stretches that a worker keeps aligned; beyond this it starts anew.
KEPT_STRETCHES = 450_000
#: Pairs of ids in one part of the stored counts, and parts that a worker keeps in memory.
PART_PAIRS, KEPT_PARTS = 250_000, 64
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def group_tokens(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each token, from 0: tokens that overlap, directly or through others."""
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    breaks = np.concatenate(([False], starts[order][1:] >= reached[:-1]))
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(breaks)
    return groups


def tally(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's weights."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(weights[order], first) if len(first) else weights[:0]


def _each_with_each(a: np.ndarray, b: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b``, two sorted lists of groups, of all pairs that share a group."""
    n_a, n_b = np.bincount(a, minlength=groups), np.bincount(b, minlength=groups)
    times = n_b[a]
    left = np.repeat(np.arange(len(a)), times)
    within = np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times)
    return left, (np.cumsum(n_b) - n_b)[a[left]] + within


class Aligner:
    """Aligns texts, keeping what is asked of the stretches of text it has met.

    Without ``score`` that is the pairs of ids that they link.  With it, their groups
    and counts, the last two being what ``score`` makes of pairs and numbers of links.
    """

    def __init__(self, vocabulary: str, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core
        self.a = Tokenizer.from_str(vocabulary)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        special = self.a.get_added_tokens_decoder()
        names = sorted((i, name) for name, i in self.a.get_vocab().items() if i not in special)
        self.a_bytes = {i: bytes(map(letters.__getitem__, name)) for i, name in names}
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        # the same merges by rank, which is faster for short texts and fails on very long ones
        self.quick = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks={t: i for i, t in self.a_bytes.items()},
                                       special_tokens={})
        self.a_size = np.zeros(names[-1][0] + 1, np.int64)
        self.a_size[list(self.a_bytes)] = [len(t) for t in self.a_bytes.values()]
        self.b_size = np.fromiter(map(len, self.b_bytes), np.int64, len(pieces))
        self.space = self.b.piece_to_id("▁")
        self.whole = any(re.search("[^▁]▁", p) for p in pieces)
        self.span = len(pieces)
        self.use("", None)

    def use(self, purpose: str, score: Callable[[np.ndarray, np.ndarray], np.ndarray] | None) -> Aligner:
        """Start with no known stretch, unless the purpose is still the same."""
        if purpose != getattr(self, "purpose", None) or len(self.known) > KEPT_STRETCHES:
            self.purpose, self.score = purpose, score
            self.known: dict[str, int] = {}
            self.unfit: set[int] = set()  # where a side does not give the text back
            self.kept: list = []
            self.counts = array("q")
        return self

    def learn(self, new: list[str]) -> None:
        """Align stretches not met before, all at once."""
        a_ids = [self.quick.encode_ordinary(s) if len(s) < LONG
                 else self.a.encode(s, add_special_tokens=False).ids for s in new]
        b_ids = [ids if s != " " else [self.space]
                 for s, ids in zip(new, self.b.encode([s[1:] for s in new], num_threads=1), strict=True)]
        known = len(self.known)
        self.known.update(zip(new, range(known, known + len(new)), strict=True))
        good = self._given_back(new, a_ids, b_ids, 0, len(new))
        if len(good) < len(new):
            self.unfit.update(set(range(known, known + len(new))).difference([known + i for i in good]))
        kept, counts = [b""] * len(new), np.zeros((len(new), len(COUNTS)), np.int64)
        if good:
            self._align([a_ids[i] for i in good], [b_ids[i] for i in good], good, kept, counts)
        self.kept += kept
        if self.score:
            self.counts.frombytes(counts.tobytes())

    def _given_back(self, texts: list[str], a_ids: list[list[int]], b_ids: list[list[int]],
                    start: int, end: int) -> list[int]:
        """The texts from ``start`` to ``end`` that the tokens of both sides are byte for byte.

        Nearly all are, so many are compared at once, and halved where one is not.
        """
        whole = "".join(texts[start:end]).encode()
        if all(b"".join(map(side.__getitem__, chain.from_iterable(ids[start:end]))) == whole
               for side, ids in ((self.a_bytes, a_ids), (self.b_bytes, b_ids))):
            return list(range(start, end))
        if end - start == 1:
            return []
        half = (start + end) // 2
        return [*self._given_back(texts, a_ids, b_ids, start, half), *self._given_back(texts, a_ids, b_ids, half, end)]

    def _align(self, a_of: list[list[int]], b_of: list[list[int]], at: list[int], kept: list,
               counts: np.ndarray) -> None:
        """Fill in what is kept of stretches with the given tokens, at their places ``at``."""
        in_a, in_b = (np.fromiter(map(len, ids), np.int64, len(at)) for ids in (a_of, b_of))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a_of, b_of))
        size = np.concatenate((self.a_size[a], self.b_size[b]))
        ends = np.concatenate((np.cumsum(size[:len(a)]), np.cumsum(size[len(a):])))
        group = group_tokens(ends - size, ends)
        of_a, of_b, groups = group[:len(a)], group[len(a):], int(group.max()) + 1
        # the last group of each stretch, and the stretch of each group
        last = of_a[np.cumsum(in_a) - 1]
        stretch = np.repeat(np.arange(len(at)), np.diff(last, prepend=-1))
        # equal ids within a group are paired once, with the number of their links
        id_a, times_a = tally(of_a * len(self.a_size) + a, np.ones_like(a))
        id_b, times_b = tally(of_b * self.span + b, np.ones_like(b))
        of_id = id_a // len(self.a_size)
        left, right = _each_with_each(of_id, id_b // self.span, groups)
        code = id_a[left] % len(self.a_size) * self.span + id_b[right] % self.span
        bounds = np.searchsorted(of_id[left], np.append(0, last + 1))
        if not self.score:
            for i, start, end in zip(at, bounds.tolist(), bounds[1:].tolist(), strict=False):
                kept[i] = code[start:end].tobytes()
            return
        links = np.bincount(of_a, minlength=groups) * np.bincount(of_b, minlength=groups)
        scores = np.add.reduceat(self.score(code, times_a[left] * times_b[right]), bounds[:-1], axis=0)
        counts[at] = np.column_stack([in_a, in_b, np.diff(last, prepend=-1),
                                      np.add.reduceat(links, np.append(0, last[:-1] + 1)), scores])
        named = list(map("|".join, zip(self._named(a, of_a), self._named(b, of_b), strict=True)))
        for i, start, end in zip(at, [0, *(last + 1).tolist()], (last + 1).tolist(), strict=False):
            kept[i] = ";".join(named[start:end])

    @staticmethod
    def _named(ids: np.ndarray, groups: np.ndarray) -> list[str]:
        """The ids of each group as text."""
        names = list(map(str, ids.tolist()))
        ends = np.cumsum(np.bincount(groups)).tolist()
        return [names[start] if end - start == 1 else ",".join(names[start:end])
                for start, end in zip([0, *ends], ends, strict=False)]

    def place(self, texts: list[str]) -> list[list[int]]:
        """The known stretches that make up each text; none where the tokenizers do not give it back."""
        cut = [[] if not t else [" " + t] if self.whole else STRETCH.findall(" " + t) for t in texts]
        new = set(chain.from_iterable(cut)).difference(self.known)
        if new:
            self.learn(list(new))
        placed = [list(map(self.known.__getitem__, c)) for c in cut]
        return [p if self.unfit.isdisjoint(p) else [] for p in placed] if self.unfit else placed

    def linked(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of ids, and how many of the texts link each."""
        found = [np.unique(np.frombuffer(b"".join(map(self.kept.__getitem__, set(p))), np.int64))
                 for p in self.place(texts)]
        every = np.concatenate(found) if found else np.zeros(0, np.int64)
        return tally(every, np.ones_like(every))


def _load_aligner(docs: DataFrame, vocabulary: str, model: str):
    """A function that gives each worker its aligner."""
    with open(vocabulary, encoding="utf-8") as file:
        source = file.read()
    with open(model, "rb") as file:
        proto = file.read()
    name = "align-" + hashlib.sha256(source.encode() + proto).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast((source, proto))
    return lambda: worker_state(name, lambda: Aligner(*shared.value))


def count_pairs(docs: DataFrame, vocabulary: str, model: str, text: str = "text") -> DataFrame:
    """Pairs of ids that documents link: ``a``, ``b``, ``documents`` and ``best``.

    ``documents`` is how many documents link the pair, and ``best`` whether no
    other partner of ``a`` is linked by more.
    """
    aligner = _load_aligner(docs, vocabulary, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, held = aligner(), []

        def summed() -> tuple[np.ndarray, np.ndarray]:
            return tally(*map(np.concatenate, zip(*held, strict=True)))

        def batch() -> pa.RecordBatch:
            codes, documents = summed()
            return pa.RecordBatch.from_arrays([pa.array(codes // made.span), pa.array(codes % made.span),
                                               pa.array(documents)], names=["a", "b", "documents"])

        for whole in batches:
            for part in slices(whole, 0):
                held.append(made.use("pairs", None).linked([t or "" for t in part.column(0).to_pylist()]))
                if sum(len(codes) for codes, _ in held) > 8 * PART_PAIRS:
                    held = [summed()]
                if len(held[0][0]) > 4 * PART_PAIRS:
                    yield batch()
                    held = []
        if held:
            yield batch()

    pairs = (docs.select(col(text).alias("_text")).mapInArrow(run, "a long, b long, documents long")
             .groupBy("a", "b").agg(F.sum("documents").alias("documents")))
    # one id has at most as many partners as the other vocabulary has tokens
    most = F.max("documents").over(Window.partitionBy("a"))
    return pairs.select("a", "b", "documents", (F.col("documents") == most).alias("best"))


def _store(pairs: DataFrame) -> tuple[str, int]:
    """Write pairs to the shared folder in parts of bounded size; the folder and the number of parts."""
    spark = pairs.sparkSession
    folder = new_run_dir(spark, "pairs")
    pairs.write.parquet(f"{folder}/all")
    pairs = spark.read.parquet(f"{folder}/all")
    parts = pairs.count() // PART_PAIRS + 1
    (pairs.withColumn("part", F.col("a") % parts).repartition(parts, "part")
     .write.partitionBy("part").parquet(f"{folder}/parts"))
    return f"{folder}/parts", parts


def align_documents(docs: DataFrame, vocabulary: str, model: str, text: str = "text",
                    keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the aligned tokens of each whole text.

    ``vocabulary`` is the path of a byte-level BPE vocabulary in JSON, its ids in the order
    of its merges (side A), which gets the text after a space; ``model`` that of a piece model that adds the space
    itself (side B).  Names of special tokens are plain text.  New columns:

    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens, groups and links,
    * ``n_best``: links to a partner that no other exceeds in documents, corpus-wide,
    * ``count_sum``: over all links, the number of documents that link the same ids,
    * ``groups``: the ids of every group in order, as ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that a side does not give back byte for byte,
    has no tokens: zeros and an empty ``groups``.  Columns of these names are replaced.
    """
    aligner = _load_aligner(docs, vocabulary, model)
    folder, parts = _store(count_pairs(docs, vocabulary, model, text))

    def load(part: int) -> tuple[np.ndarray, np.ndarray]:
        store, path = fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)
        table = pq.read_table(f"{path}/part={part}", filesystem=store, partitioning=None)
        a, b, documents, best = (table.column(c).to_numpy() for c in ("a", "b", "documents", "best"))
        code = a * aligner().span + b
        order = np.argsort(code)
        return code[order], np.column_stack([best, documents])[order]

    def score(code: np.ndarray, times: np.ndarray) -> np.ndarray:
        read = worker_state(folder, lambda: functools.lru_cache(KEPT_PARTS)(load))
        part, scores = code // aligner().span % parts, np.empty((len(code), 2), np.int64)
        for p in np.unique(part).tolist():
            at = np.flatnonzero(part == p)
            codes, values = read(p)
            scores[at] = values[np.searchsorted(codes, code[at])] * times[at, None]
        return scores

    def compute(texts: list[str]) -> list[pa.Array]:
        made = aligner().use(folder, score)
        placed = made.place(texts)
        size = np.fromiter(map(len, placed), np.int64, len(placed))
        at = np.fromiter(chain.from_iterable(placed), np.int64, size.sum())
        each, ends = np.frombuffer(made.counts, np.int64).reshape(-1, len(COUNTS)), np.cumsum(size)
        sums = []
        for column in each.T:
            upto = np.append(0, np.cumsum(column[at]))
            sums.append(pa.array(upto[ends] - upto[ends - size]))
        return [*sums, pa.array([";".join(map(made.kept.__getitem__, p)) for p in placed], pa.string())]

    fields = [StructField(name, LongType()) for name in COUNTS] + [StructField("groups", StringType())]
    return map_texts(docs, text, fields, compute, keep)
