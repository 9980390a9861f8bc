"""Periodic runs of words, against a search through all periods."""

import random

import numpy as np
import pytest

from tributary.llm import repetitions
from tributary.llm.queries import run_digests


def all_runs(words, shortest, repeats):
    found = set()
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            smaller = any(all(words[k] == words[k + q] for k in range(start, start + length - q))
                          for q in range(1, period))
            if i > start and length >= max(shortest, repeats * period) and not smaller:
                found.add((start, length, period))
            i += i == start
            i += i + period < len(words) and words[i] != words[i + period]
    return sorted(found, key=lambda run: (run[0], run[2]))


def kept_words(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def periodic_texts(count):
    # a few short phrases, each said several times, made up for the test
    draw = random.Random(7)
    for _ in range(count):
        letters = "abcd"[:draw.randint(1, 4)]
        yield [w for _ in range(draw.randint(1, 5))
               for w in [draw.choice(letters) for _ in range(draw.randint(1, 5))] * draw.randint(1, 7)]


def test_lyndon_lengths_follow_their_definition():
    draw = random.Random(2)
    for _ in range(500):
        x = [draw.randint(1, 3) for _ in range(draw.randint(1, 12))]
        longest = [max(j - i for j in range(i + 1, len(x) + 1) if all(x[i:j] < x[k:j] for k in range(i + 1, j)))
                   for i in range(len(x))]
        assert repetitions.lyndon_lengths(np.array(x)).tolist() == longest


@pytest.mark.parametrize(("shortest", "repeats"), [(6, 4), (2, 2), (6, 3), (12, 2)])
def test_runs_equal_a_search_through_all_periods(shortest, repeats):
    texts = list(periodic_texts(600))
    made = repetitions.collapse([" ".join(t) for t in texts], shortest, repeats)
    for words, (runs, collapsed) in zip(texts, made, strict=True):
        assert runs == all_runs(words, shortest, repeats)
        assert collapsed == kept_words(words, runs)


def test_odd_texts_and_columns(spark):
    rows = [(1, None), (2, ""), (3, " \t\x0b\n"), (4, "no " * 6), (5, "no\x1cno " * 3), (6, "a\xa0b " * 7 + "end"),
            (7, "x y z " * 100_000), (None, "one two"), (None, "one two")]
    docs = spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in repetitions.collapse_runs(docs).collect()}
    assert [(found[i].runs, found[i].collapsed) for i in (1, 2, 3)] == [([], "")] * 3
    assert (found[4].runs, found[4].collapsed) == ([(0, 6, 1)], "no")
    assert (found[5].runs, found[5].collapsed) == ([], "no\x1cno no\x1cno no\x1cno")
    assert (found[6].runs, found[6].collapsed) == ([(0, 7, 1)], "a\xa0b end")
    assert (found[7].runs, found[7].collapsed) == ([(0, 300_000, 3)], "x y z")
    assert found[None].collapsed == "one two"
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    assert (digests[7].n_runs, digests[7].start, digests[7].length, digests[7].period) == (1, 0, 300_000, 3)
    assert digests[7].exponent_milli == 100_000_000 and digests[1].start is None
    assert run_digests(docs.limit(0)).count() == 0
