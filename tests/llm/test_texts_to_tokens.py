"""Encoding, counting and storing tokens, against whole-text encodings of the tokenizers' own libraries."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tributary.llm import bpe, token_counts, token_files
from tributary.llm.texts import open_shared

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, WORDS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "word_bpe_49k.json")
PIECES = ["a", "aa", " ", "  ", "\n", "\t", "\x1c", "é", "中", "👍", "\xa0", "'s", "1", "!?", "the", "ing",
          "<|endoftext|>", "<|end", "\x00", "==", "\u0301"]


def odd_texts(count):
    # random strings of pieces that tokenizers treat specially, made up for the test
    draw = random.Random(3)
    return ["", " ", "a" * 3000, " " * 3000] + ["".join(draw.choice(PIECES) for _ in range(draw.randint(1, 40)))
                                                for _ in range(count)]


def test_trie_walk_encodes_like_the_library():
    with open(BYTES, encoding="utf-8") as file:
        codec = bpe.Codec(file.read())
    library, texts = Tokenizer.from_file(BYTES), odd_texts(2000)
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert codec.decode(ids) == library.decode(expected, skip_special_tokens=False) == text


def test_every_token_encodes_to_itself():
    with open(BYTES, encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary(file.read())
    encoded = vocabulary.encode_words(vocabulary.ids)
    assert all(encoded[token] == [i] for token, i in vocabulary.ids.items())


def test_words_encode_like_whole_texts():
    # every character of the first blocks between letters, and odd strings
    with open(WORDS, encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    texts = odd_texts(500) + [f"Ab{chr(c)}C'S {chr(c)}x" for c in range(0x600)] + ["İSTANBUL ΣΑΣ Ĳ ſ, don't"]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_hold_all_ids_in_key_order(spark):
    texts = odd_texts(60) + [None, "same", "same"]
    rows = [(i * 7 % len(texts), t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    index = token_files.write_token_files(docs, WORDS, end_id=2, length=16, batch=4)
    found = {r["doc_id"]: r for r in token_files.read_checksums(index).collect()}
    library, start = Tokenizer.from_file(WORDS), 0
    for key, text, _ in sorted(rows):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(found[key]) == (key, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    first = index.orderBy("start").first()
    with open_shared(first["file"], "read") as source:
        ids, mask = token_files.SequenceReader(source).sequence(0)
        assert len(ids) == len(mask) == 16 and mask.to_pylist()[0]


def test_token_files_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.read_checksums(token_files.write_token_files(docs, WORDS, end_id=2)).count() == 0


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_allotted_tokens_match_a_byte_by_byte_count(rule):
    draw = random.Random(5)
    for _ in range(300):
        tokens = [draw.randint(1, 5) for _ in range(draw.randint(1, 12))]
        cuts = sorted(draw.randint(0, sum(tokens)) for _ in range(draw.randint(0, 5)))
        sections = np.diff([0, *cuts, sum(tokens)])
        owner = np.repeat(np.arange(len(sections)), sections)
        expected, at = np.zeros(len(sections), int), 0
        for size in tokens:
            part = owner[at:at + size]
            counts = np.bincount(part)
            expected[{"start": part[0], "end": part[-1], "most": int(counts.argmax())}[rule]] += 1
            at += size
        assert token_counts.allot(np.array(tokens), sections, rule).tolist() == expected.tolist()


def test_section_counts_add_up_to_the_document(spark):
    texts = [*odd_texts(50), None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "section long, text string") \
        .withColumnRenamed("section", "doc_id")
    rows = token_counts.count_tokens(docs, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "most", ["doc_id"]).collect()
    library = Tokenizer.from_file(BYTES)
    library.encode_special_tokens = True
    for i, text in enumerate(texts):
        mine = [r for r in rows if r["doc_id"] == i]
        assert sum(r["n_tokens"] for r in mine) == len(library.encode(text or "", add_special_tokens=False).ids)
        assert sum(r["n_chars"] for r in mine) == len(text or "")
        assert [r["section"] for r in sorted(mine, key=lambda r: r["section"])] == list(range(1, len(mine) + 1))


def test_very_long_white_space_is_counted(spark):
    texts = ["a" + " " * 1_200_000 + "b c\n" + "\t" * 150_000 + "d", " " * 99_999 + "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = token_counts.count_tokens(docs, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), keep=["doc_id"]).collect()
    library = Tokenizer.from_file(BYTES)
    for i, text in enumerate(texts):
        assert sum(r["n_tokens"] for r in rows if r["doc_id"] == i) == len(library.encode(text).ids)
