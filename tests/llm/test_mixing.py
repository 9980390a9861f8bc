"""Mixes of sources: targets against exact water-filling, and what is taken against the targets."""

import re
from collections import defaultdict
from fractions import Fraction

import pytest

from tributary.llm import mixing


def water_fill(sizes, weights, total, epochs):
    """The exact shares: cap what is above its limit, share the rest again."""
    capped = {s for s in sizes if not sizes[s]}
    while True:
        free = [s for s in sizes if s not in capped and weights[s]]
        left = total - sum(epochs * sizes[s] for s in capped)
        level = Fraction(left, sum(weights[s] for s in free)) if free else 0
        above = {s for s in free if level * weights[s] >= epochs * sizes[s]}
        if not above:
            return {s: epochs * sizes[s] if s in capped else level * weights[s] for s in sizes}
        capped |= above


def make_docs(spark):
    # texts of "w" words, one of them far longer than the rest, made up for the test
    rows = [(i, " \t\n".join(["w"] * (1 + i * 7 % 23)), ["big", "b", None, "tiny", "Ä"][0 if i % 3 else i % 5], "x")
            for i in range(600)]
    rows += [(1000, "w " * 5000, "b", "x"), (1001, None, "big", "x"), (1002, " \x0b\n", "void", "x"),
             (1003, "a\x1cb\xa0c d", "big", "x"), (None, "w w", "big", "x"), (None, "w w", "big", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


WEIGHTS = {"big": 1, "b": 2, None: 3, "tiny": 9, "Ä": 1, "void": 5}


@pytest.mark.parametrize("share", [0.3, 1.5, 2.0, 5.0])
def test_sources_meet_their_exact_shares(spark, share):
    docs = make_docs(spark)
    weights = spark.createDataFrame(list(WEIGHTS.items()), "source string, weight long")
    rows = mixing.plan_mix(docs.repartition(5), weights, share, 2.0, seed=1).join(
        docs.select("doc_id", "text", "source").distinct(), "doc_id", "left").collect()
    again = mixing.plan_mix(docs.repartition(3), weights, share, 2.0, seed=1).collect()
    assert sorted((str(r.doc_id), r.taken) for r in rows) == sorted((str(r.doc_id), r.taken) for r in again)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        source = r.source if r.doc_id is not None else "big"
        text = r.text if r.doc_id is not None else "w w"
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) and 0 <= r.taken <= 2 * r["size"]
        sizes[source] += r["size"]
        taken[source] += r.taken
        targets[source] = r.target
    want = water_fill(sizes, WEIGHTS, Fraction(share) * sum(sizes.values()), 2)
    for source, size in sizes.items():
        assert targets[source] == pytest.approx(float(want[source]))
        assert abs(taken[source] - want[source]) <= 0.5


def test_the_mix_holds_the_words_taken(spark):
    docs = make_docs(spark).where("doc_id is not null")
    weights = spark.createDataFrame([("big", 1), (None, 5)], "source string, weight long")
    mix = mixing.mix_documents(docs, weights, 0.9, 2.0)
    assert mix.columns == docs.columns
    words = defaultdict(int)
    for r in mix.collect():
        words[r.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    plan = mixing.plan_mix(docs, weights, 0.9, 2.0).where("taken > 0").collect()
    assert dict(words) == {r.doc_id: r.taken for r in plan}


def test_an_empty_table_gives_an_empty_mix(spark):
    docs = make_docs(spark).limit(0)
    weights = spark.createDataFrame([], "source string, weight long")
    assert mixing.plan_mix(docs, weights).count() == 0
