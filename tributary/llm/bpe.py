"""Byte-level BPE encoding by traversing a trie of distinct words.

The BPE encoding of a string is settled by its last token: the one token that
ends the string and fits what the rest of the string encodes to.  So the words
of a corpus form a trie whose nodes each hold one last token, and a depth-first
walk computes the encoding of every shared prefix once.  Sorted words list the
trie's leaves in depth-first order; the stack of the current branch is all that
has to be kept.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField

from tributary.llm.texts import map_texts, worker_state

#: White space as Unicode defines it; a word never runs from other characters into it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A stretch of white space with the characters after it: whole words, so its encoding stands alone.
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: The split of a text into words that byte-level vocabularies are built on.
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
                     rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Encodings of chunks that a worker keeps; beyond this it starts anew.
KEPT_CHUNKS = 600_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file, and that byte."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE vocabulary file."""

    def __init__(self, source: str):
        held = json.loads(source)
        letters = byte_letters()

        def as_bytes(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        self.special = {t["content"]: t["id"] for t in held["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in held["model"]["vocab"].items() if t not in self.special}
        self.text = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.rank: dict[tuple[bytes, bytes], int] = {}
        self.parts: dict[bytes, tuple[int, bytes, bytes]] = {}
        for rank, merge in enumerate(held["model"]["merges"]):
            left, right = map(as_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            self.rank[left, right] = rank
            self.parts.setdefault(left + right, (rank, left, right))
        self.fits: dict[int, bool] = {}
        # where a string stands among the tokens: the longest end of it that starts a token
        self.starts = sorted({t[:i] for t in self.ids for i in range(len(t) + 1)})
        self.place = {start: i for i, start in enumerate(self.starts)}
        self.steps: dict[int, tuple[int, int]] = {}
        # by token id: the next shorter token that ends it, and its length
        self.shorter, self.length = ([0] * (max(self.text, default=0) + 1) for _ in range(2))
        for token, i in self.ids.items():
            self.shorter[i], self.length[i] = self._token_at_end(token[1:]), len(token)
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") \
            if self.special else None

    def _token_at_end(self, string: bytes) -> int:
        """The longest token that ends ``string``; -1 for an empty one."""
        while string and string not in self.ids:
            string = string[1:]
        return self.ids[string] if string else -1

    def _step(self, place: int, byte: int) -> tuple[int, int]:
        """The place after one more byte, and the longest token that ends there."""
        string = self.starts[place] + bytes((byte,))
        while string not in self.place:
            string = string[1:]
        found = self.place[string], self._token_at_end(string)
        self.steps[place << 8 | byte] = found
        return found

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The tokens that stand at one edge of ``token`` while it is merged, each with its end."""
        edge, until = [], float("inf")
        while True:
            edge.append((token, until))
            if token not in self.parts:
                return edge
            until, *halves = self.parts[token]
            token = halves[side]

    def _fit(self, left: int, right: int) -> bool:
        """Whether the two tokens side by side stay as they are.

        They do unless, at some time of the merging, a merge joins what then
        stands at their common border.  Of two equal merges the left one goes first.
        """
        self.fits[left << 32 | right] = known = not any(
            (rank := self.rank.get((a, b))) is not None and rank < a_end and rank <= b_end
            for a, a_end in self._edge(self.text[left], 1) for b, b_end in self._edge(self.text[right], 0))
        return known

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """The token ids of every distinct word, by a depth-first walk of their trie."""
        steps, fits, shorter, length = self.steps, self.fits, self.shorter, self.length
        encoded: dict[bytes, list[int]] = {}
        # of each prefix on the current branch: the last token, and its place among the tokens
        last, places = [-1], [self.place[b""]]
        before = b""
        for word in sorted(set(words)):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1:], places[shared + 1:]
            place = places[shared]
            for end in range(shared, len(word)):
                byte = word[end]
                place, token = steps.get(place << 8 | byte) or self._step(place, byte)
                while start := end + 1 - length[token]:
                    known = fits.get(last[start] << 32 | token)
                    if self._fit(last[start], token) if known is None else known:
                        break
                    token = shorter[token]
                last.append(token)
                places.append(place)
            out, end = [], len(word)
            while end:
                out.append(last[end])
                end -= length[last[end]]
            encoded[word] = out[::-1]
            before = word
        return encoded


class Codec:
    """Encodes and decodes whole texts, keeping the encodings of chunks and words seen before."""

    def __init__(self, source: str):
        self.vocabulary = Vocabulary(source)
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        special = self.vocabulary.special_split
        plain = [special.split(t) if special and special.search(t) else [t] for t in texts]
        cut = [[CHUNK.findall(part) for part in parts[::2]] for parts in plain]
        if len(self.chunks) > KEPT_CHUNKS:
            self.chunks, self.words = {}, {}
        new = set(chain.from_iterable(chain.from_iterable(cut))).difference(self.chunks)
        parts_of = {chunk: WORD.findall(chunk) for chunk in new}
        fresh = {w: w.encode() for w in set(chain.from_iterable(parts_of.values())).difference(self.words)}
        encoded = self.vocabulary.encode_words(fresh.values())
        for word, name in fresh.items():
            self.words[word] = array("I", encoded[name]).tobytes()
        known = self.words
        for chunk, parts in parts_of.items():
            self.chunks[chunk] = known[parts[0]] if len(parts) == 1 else b"".join([known[w] for w in parts])
        get = self.chunks.__getitem__
        out = []
        for parts, chunks in zip(plain, cut, strict=True):
            ids = [b"".join(map(get, c)) for c in chunks]
            for i, name in enumerate(parts[1::2]):
                ids[i] += self.vocabulary.special[name].to_bytes(4, "little")
            out.append(b"".join(ids))
        return out

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.vocabulary.text.__getitem__, np.frombuffer(ids, "<u4").tolist())) \
            .decode("utf-8", "replace")


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None,
                     digests: bool = False) -> DataFrame:
    """``docs`` with ``n_tokens`` and the packed ``token_ids`` of each whole text; null counts as empty.

    ``vocabulary`` is the path of a byte-level BPE vocabulary in JSON.  With
    ``digests`` the ids and the text decoded from them come as SHA-256 instead.
    """
    with open(vocabulary, encoding="utf-8") as file:
        source = file.read()
    name = "bpe-" + hashlib.sha256(source.encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(source)

    def compute(texts: list[str]) -> list[pa.Array]:
        codec = worker_state(name, lambda: Codec(shared.value))
        ids = codec.encode(texts)
        counts = pa.array([len(i) // 4 for i in ids], pa.int64())
        if not digests:
            return [counts, pa.array(ids, pa.binary())]
        return [counts, pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                pa.array([hashlib.sha256(codec.decode(i).encode()).hexdigest() for i in ids])]

    fields = [StructField("n_tokens", LongType())]
    fields += [StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())] \
        if digests else [StructField("token_ids", BinaryType())]
    return map_texts(docs, text, fields, compute, keep)
