"""Stretches of a text that repeat themselves periodically, and the text with each said once.

A run is a stretch of words that equals itself shifted by a period and that no
neighbouring word extends.  Under one of two orders of the words, by number or the
other way round, each run holds a Lyndon word as long as its period: a word smaller
than all its own endings.  The first phase of Baier's suffix sorter groups suffixes
by the longest Lyndon word that they start with, so it gives all candidates at once,
and comparing the text with itself from there on, in both directions, gives the run.

Words that cannot lie in a run are set aside first: within one, each few words in a
row occur again, and so in every stretch that is left.
"""

from __future__ import annotations

from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tributary.llm.texts import map_texts

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
#: Bits of the table that finds words in a row that occur twice.
MOST_BITS = 24


def lyndon_lengths(letters: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place.

    Suffixes are grouped by first letter, and the groups taken from the greatest down.
    Each member points to the nearest place before it that is in a lower group.  A
    place with n pointers reads on with n times the group's word: it moves to a new
    group just above its own, higher for more pointers.  No word goes beyond a letter 0.
    """
    count = len(letters)
    order = np.argsort(letters, kind="stable")
    starts = np.flatnonzero(np.diff(letters[order], prepend=-1))
    members = [part.tolist() for part in np.split(order, starts[1:])]
    group = np.repeat(np.arange(len(members)), np.diff(np.append(starts, count)))[np.argsort(order)].tolist()
    word, lengths = [1] * len(members), [1] * count
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    # places whose group is not taken yet, as a list linked both ways; one more at either end
    left, right = list(range(-1, count + 1)), list(range(1, count + 3))
    left[0] = count + 1
    lowest = 0 if count and letters[order[0]] == 0 else -1
    now = len(members) - 1
    while now > lowest:
        pointers: dict[int, int] = {}
        for i in members[now]:
            if group[i] == now:
                before, after = left[i + 1], right[i + 1]
                right[before], left[after] = after, before
                pointers[before] = pointers.get(before, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        size = word[now]
        for place, times in pointers.items():
            if place and group[place - 1] != lowest:
                lengths[place - 1] += times * size
                moved.setdefault((times, group[place - 1]), []).append(place - 1)
        for times, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new, places = len(members), moved[times, old]
            members.append(places)
            word.append(word[old] + times * size)
            for i in places:
                group[i] = new
            over = above[old]
            above.append(over)
            below.append(old)
            above[old] = new
            below[over] = new
        members[now] = []
        now = below[now]
    return np.array(lengths, np.int64)


def _same(x: np.ndarray, y: np.ndarray) -> int:
    """Letters that two texts have in common from their start."""
    size, most = 64, min(len(x), len(y))
    done = 0
    while done < most:
        differ = x[done:done + size][:most - done] != y[done:done + size][:most - done]
        at = int(differ.argmax())
        if differ[at]:
            return done + at
        done += len(differ)
        size *= 2
    return most


def runs_of(letters: np.ndarray, shortest: int, repeats: int) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs of ``letters``, which start and end with 0 and may hold more.

    Runs are at least ``shortest`` letters and ``repeats`` (2 or more) periods long; none holds a 0.
    """
    found = set()
    for ordered in (letters, np.where(letters > 0, letters.max() + 1 - letters, 0)):
        lengths = lyndon_lengths(ordered)
        # the Lyndon word starts again after each period
        root, place = letters > 0, np.arange(len(letters))
        for k in range(1, repeats - 1):
            root &= lengths[np.minimum(place + k * lengths, len(letters) - 1)] == lengths
        reached: dict[int, int] = {}
        for i in np.flatnonzero(root).tolist():
            period = int(lengths[i])
            if i + period <= reached.get(period, 0):
                continue  # within the run found last
            start = i - _same(letters[:i][::-1], letters[:i + period][::-1])
            reached[period] = end = i + period + _same(letters[i:], letters[i + period:])
            if end - start >= max(shortest, repeats * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _candidates(words: np.ndarray, text: np.ndarray, shortest: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of words that may lie in a run, and the stretch of each place.

    Within a run every ``row`` words occur again one period away.  So only stretches
    remain in which each word is part of such a repeated row, found by a hash that may
    let others pass; as stretches shrink, fewer rows find their like.
    """
    row = min(max(shortest, repeats * q) - q for q in range(1, shortest + 1))
    at, stretch = np.arange(len(words)), text.astype(np.int64)
    while len(at) >= shortest:
        bits = min(MOST_BITS, int(len(at)).bit_length() + 2)
        mixed = stretch[:len(at) - row + 1].astype(np.uint64)
        for k in range(row):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[at[k:len(at) - row + 1 + k]].astype(np.uint64)
        mixed ^= mixed >> np.uint64(32)
        slot = (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - bits)).astype(np.int64)
        inside = stretch[:len(slot)] == stretch[row - 1:]
        again = inside & (np.bincount(slot[inside], minlength=1 << bits)[slot] > 1)
        change = np.zeros(len(at) + 1, np.int64)
        change[:len(slot)] += again
        change[row:] -= again
        kept = np.cumsum(change[:-1]) > 0
        left, of = at[kept], stretch[kept]
        breaks = (np.diff(left, prepend=-2) > 1) | (np.diff(of, prepend=-1) != 0)
        of = np.cumsum(breaks) - 1
        long = np.bincount(of)[of] >= shortest if len(of) else np.zeros(0, bool)
        left, of = left[long], of[long]
        if len(left) > 0.9 * len(at):
            return left, of
        at, stretch = left, of
    return at[:0], stretch[:0]


class _Numbers(dict):
    """Numbers words as they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def collapse(texts: list[str], shortest: int, repeats: int) -> list[tuple[list[tuple[int, int, int]], str]]:
    """The runs of each text, and its words with each run cut to its first period."""
    split = [t.encode().split() for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    first = np.cumsum(sizes) - sizes
    words = np.fromiter(map(_Numbers().__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
    at, stretch = _candidates(words, np.repeat(np.arange(len(split)), sizes), shortest, repeats)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    dropped: dict[int, np.ndarray] = {}
    if len(at):
        # stretches one after the other, with a 0 around each
        place = np.arange(len(at)) + np.cumsum(np.diff(stretch, prepend=stretch[0]) != 0) + 1
        letters = np.zeros(place[-1] + 2, np.int64)
        letters[place] = np.unique(words[at], return_inverse=True)[1] + 1
        origin = np.zeros(len(letters), np.int64)
        origin[place] = at
        for start, length, period in runs_of(letters, shortest, repeats):
            word = int(origin[start])
            text = int(np.searchsorted(first, word, "right")) - 1
            word -= int(first[text])
            runs[text].append((word, length, period))
            keep = dropped.setdefault(text, np.ones(sizes[text], bool))
            keep[word + period:word + length] = False
    return [(found, b" ".join(compress(w, dropped[i].tolist()) if i in dropped else w).decode())
            for i, (found, w) in enumerate(zip(runs, split, strict=True))]


def collapse_runs(docs: DataFrame, text: str = "text", shortest: int = 6, repeats: int = 4,
                  keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the ``runs`` of each whole text and the ``collapsed`` text.

    Words are what lies between ASCII white space, numbered from 0.  ``runs`` holds start,
    length and smallest period of every run of at least ``shortest`` words and ``repeats``
    periods, by start, then period.  ``collapsed`` leaves out each word that a run holds
    after its first period; the other words are joined by one space.  A null text counts as
    empty and gives no run and an empty text.  Columns of these names are replaced.
    """
    if repeats < 2:
        raise ValueError("a run repeats at least twice")

    def compute(texts: list[str]) -> list[pa.Array]:
        made = collapse(texts, shortest, repeats)
        runs = np.array(list(chain.from_iterable(found for found, _ in made)), np.int64).reshape(-1, 3)
        ends = np.cumsum([0] + [len(found) for found, _ in made])
        parts = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], names=RUN.fieldNames())
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts), pa.array([c for _, c in made], pa.string())]

    return map_texts(docs, text, [StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())],
                     compute, keep)
