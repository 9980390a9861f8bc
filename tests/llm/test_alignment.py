"""Aligned tokens of two vocabularies, against the tokenizers' own libraries and a plain count of links."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tributary.llm import alignment
from tributary.llm.bpe import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
PARTS = ["a", "aa", " ", "  ", "\n", "\r", "\t", "\x1c", "é", "中", "👍", "\xa0", "'s", "1", "!?", "the", "ing", "ing ",
         "<|endoftext|>", "<s>", "<0x41>", "\x00", "==", "́", "　", "}\r\n"]


def whole_encodings(texts):
    """Each text's tokens of both sides as (id, end), by the libraries alone; None where the bytes differ."""
    a, letters = Tokenizer.from_file(BYTES), byte_letters()
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for text in texts:
        sides, joined = [], []
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids
            sides.append((ids, [bytes(letters[c] for c in a.id_to_token(i)) for i in ids]))
            ids = b.encode(text)
            sides.append((ids, [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                                else b.id_to_piece(i).replace("▁", " ").encode() for i in ids]))
            joined = [b"".join(pieces) for _, pieces in sides]
        if not text or joined != [(" " + text).encode()] * 2:
            yield None
        else:
            yield [list(zip(ids, np.cumsum([len(p) for p in pieces]).tolist())) for ids, pieces in sides]


def expected(texts):
    grouped, held = [], Counter()
    for sides in whole_encodings(texts):
        groups = []
        if sides:
            cuts = sorted({end for _, end in sides[0]} & {end for _, end in sides[1]})
            groups = [([i for i, e in sides[0] if start < e <= cut], [i for i, e in sides[1] if start < e <= cut])
                      for start, cut in zip([0] + cuts, cuts)]
        grouped.append(groups)
        held.update({(x, y) for a, b in groups for x in a for y in b})
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    for groups in grouped:
        links = [(x, y) for a, b in groups for x in a for y in b]
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
               sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links),
               ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups))


def test_groups_and_links_equal_a_plain_count(spark):
    # random strings of pieces that tokenizers treat specially, made up for the test
    draw = random.Random(5)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randint(1, 40))) for _ in range(400)]
    texts += [None, "", " ", "  ", "x ", "▁", "a ▁ b", "same text", "same text", "a" * 3000, " " * 3000, "the end\n"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id long, text string, n_a string")
    found = alignment.align_documents(docs.repartition(3), BYTES, PIECES).orderBy("id").collect()
    for text, row, want in zip(texts, found, expected(texts), strict=True):
        assert (*[row[c] for c in alignment.COUNTS], row["groups"]) == want, repr(text)


def test_stored_counts_may_exceed_what_a_worker_keeps(spark, monkeypatch):
    monkeypatch.setattr(alignment, "PART_PAIRS", 20)
    monkeypatch.setattr(alignment, "KEPT_PARTS", 2)
    monkeypatch.setattr(alignment, "KEPT_STRETCHES", 30)
    texts = [f"word{i} and word{i % 7} tokenization" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(2)
    found = alignment.align_documents(docs, BYTES, PIECES).orderBy("id").collect()
    assert [(*[r[c] for c in alignment.COUNTS], r["groups"]) for r in found] == list(expected(texts))


def test_long_runs_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, " " * 1_000_000), (2, "ab" * 300_000)], "id long, text string")
    found = {r["id"]: r for r in alignment.align_documents(docs, BYTES, PIECES).collect()}
    assert all(found[i]["n_groups"] > 0 for i in (1, 2))
    assert alignment.align_documents(docs.limit(0), BYTES, PIECES).count() == 0
