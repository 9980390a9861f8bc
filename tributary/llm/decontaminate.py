"""Benchmark decontamination by pigeonhole edit matching.

An item that occurs in a text with at most k edits, cut into k + 1 pieces, has
at least one piece without any edit.  So all pieces of all items are sought at
once with an Aho-Corasick automaton, and around each hit the whole item is
verified with Myers' bit-parallel edit distance.  Short items must occur without
edits, as whole words.  Texts and items are compared as lower-case words joined
by single spaces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tributary.llm.texts import col, filter_texts, slices

WORDS = re.compile(r"\w+")


def plain_words(text: str) -> str:
    """Lower-case words joined by single spaces."""
    return " ".join(WORDS.findall(text)).lower()


class Pattern:
    """One item prepared for Myers' search: the bit mask of every character."""

    def __init__(self, words: str, edits: int, whole: bool = False):
        self.words, self.edits, self.whole = words, edits, whole
        self.masks: dict[str, int] = {}
        for i, c in enumerate(words):
            self.masks[c] = self.masks.get(c, 0) | 1 << i

    def best(self, text: str) -> tuple[int, int]:
        """Smallest edit distance of the item to any substring of ``text``, and where that ends."""
        m = len(self.words)
        full, top = (1 << m) - 1, 1 << (m - 1)
        up, down, now = full, 0, m
        least, end = m, 0
        masks = self.masks
        for i, c in enumerate(text):
            eq = masks.get(c, 0)
            cross = eq | down
            eq = (((eq & up) + up) ^ up) | eq
            rise = down | (full & ~(eq | up))
            fall = up & eq
            if rise & top:
                now += 1
            elif fall & top:
                now -= 1
            rise, fall = rise << 1 & full, fall << 1 & full
            up = fall | (full & ~(cross | rise))
            down = rise & cross
            if now < least:
                least, end = now, i + 1
        return least, end


class Matcher:
    """Finds every item of a block in a text, within the item's edit budget.

    Items of fewer than ``min_chars`` characters have none and match whole words only.
    """

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_chars: int):
        self.patterns: list[tuple[int, Pattern]] = []
        places: dict[str, list[tuple[int, int]]] = {}
        for item, words in items:
            whole = len(words) < min_chars
            edits = 0 if whole else int(len(words) * error_rate)
            at = len(self.patterns)
            self.patterns.append((item, Pattern(words, edits, whole)))
            cuts = [len(words) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                places.setdefault(words[start:end], []).append((at, start))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, (len(piece), where))
        self.pieces.make_automaton()

    def find(self, words: str) -> Iterator[tuple[int, int, int, int]]:
        """(item, distance, start, end) of the best match of each item found in ``words``."""
        found: dict[int, tuple[int, int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for last, (length, where) in self.pieces.iter(words):
            for at, offset in where:
                pattern = self.patterns[at][1]
                start = last + 1 - length - offset
                # starts within an edit budget of each other share one check
                step = start // (pattern.edits + 1)
                if (at, step) in tried or found.get(at, (1,))[0] == 0:
                    continue
                if pattern.whole:
                    if (start == 0 or words[start - 1] == " ") and words[last + 1:last + 2] in ("", " "):
                        found[at] = (0, start, last + 1)
                    continue
                tried.add((at, step))
                low = max(0, step * (pattern.edits + 1) - pattern.edits)
                high = (step + 1) * (pattern.edits + 1) + len(pattern.words) + pattern.edits
                distance, end = pattern.best(words[low:high])
                if distance <= pattern.edits and distance < found.get(at, (distance + 1,))[0]:
                    found[at] = (distance, max(0, low + end - len(pattern.words)), low + end)
        for at, (distance, start, end) in found.items():
            yield self.patterns[at][0], distance, start, end


def _blocks(items: DataFrame, item: str, text: str, block_items: int) -> Iterator[list[tuple[int, str]]]:
    """All items that have words, in blocks of bounded size, each with its words."""
    many = items.where(F.col(text).isNotNull())
    count = many.count()
    blocks = -(-count // block_items)
    for block in range(blocks):
        rows = many.where(F.pmod(F.xxhash64(item, text), F.lit(blocks)) == block).select(item, text)
        yield [(r[0], words) for r in rows.collect() if (words := plain_words(r[1]))]


def find_items(docs: DataFrame, items: DataFrame, error_rate: float = 0.05, min_chars: int = 40,
               block_items: int = 20_000, doc: str = "doc_id", text: str = "text",
               item: str = "item_id") -> DataFrame:
    """Benchmark items found in the whole texts: one row for each document and item.

    Columns: the document's and the item's key, ``distance`` in edits,
    ``start_char`` and ``end_char`` in the original text.  Items of fewer than
    ``min_chars`` characters of words are found only without edits, as whole
    words.  Null and empty texts match nothing, and items with a null key are
    left out, as no result could name them.  Repeated document rows give repeated
    results.  Items are sent to the tasks in blocks of about ``block_items``,
    each block scanning all texts.
    """
    fields = StructType([StructField("doc_key", docs.schema[doc].dataType),
                         StructField("item_key", items.schema[item].dataType),
                         StructField("distance", IntegerType()),
                         StructField("start_char", LongType()), StructField("end_char", LongType())])
    doc_type = pa.string() if docs.schema[doc].dataType.typeName() == "string" else None

    def scan(block: list[tuple[int, str]]):
        held: list[Matcher] = []

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if not held:
                held.append(Matcher(block, error_rate, min_chars))
            for batch in batches:
                for part in slices(batch, 1):
                    rows = []
                    for key, whole in zip(part.column(0).to_pylist(), part.column(1).to_pylist(),
                                          strict=True):
                        found = list(held[0].find(plain_words(whole or "")))
                        if found:
                            spans = _original_spans(whole, [(s, e) for _, _, s, e in found])
                            rows += [(key, i, d, *span)
                                     for (i, d, _, _), span in zip(found, spans, strict=True)]
                    columns = list(zip(*rows, strict=True)) or [[]] * 5
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[0], doc_type or part.column(0).type),
                         pa.array(columns[1], item_type), pa.array(columns[2], pa.int32()),
                         pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.int64())],
                        names=fields.names)
        return run

    item_type = {"string": pa.string(), "integer": pa.int32()}.get(
        items.schema[item].dataType.typeName(), pa.int64())
    source = docs.select(col(doc), col(text))
    parts = [source.mapInArrow(scan(block), fields)
             for block in _blocks(items.where(F.col(item).isNotNull()), item, text, block_items) if block]
    if not parts:
        return docs.sparkSession.createDataFrame([], fields).toDF(doc, item, *fields.names[2:])
    return reduce(DataFrame.unionAll, parts).toDF(doc, item, *fields.names[2:])


def _original_spans(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character ranges of the original text that cover the given ranges of its plain words."""
    starts, places, at = [], [], 0
    for match in WORDS.finditer(text):
        starts.append(at)
        places.append(match.span())
        at += len(match[0].lower()) + 1
    from bisect import bisect_right
    return [(places[max(0, bisect_right(starts, s) - 1)][0],
             places[max(0, bisect_right(starts, max(s, e - 1)) - 1)][1]) for s, e in spans]


def drop_leaked(docs: DataFrame, items: DataFrame, error_rate: float = 0.05, min_chars: int = 40,
                block_items: int = 20_000, text: str = "text", item: str = "item_id") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, columns unchanged.

    Items are found as by ``find_items``, those with a null key included.
    """
    def clean(block: list[tuple[int, str]]):
        held: list[Matcher] = []

        def keeps(texts: list[str]) -> list[bool]:
            if not held:
                held.append(Matcher(block, error_rate, min_chars))
            return [next(held[0].find(plain_words(t)), None) is None for t in texts]
        return keeps

    for block in _blocks(items, item, text, block_items):
        if block:
            docs = filter_texts(docs, text, clean(block))
    return docs
