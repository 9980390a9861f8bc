"""Token counts of the sections of a document.

The whole document is encoded once.  Tokens and sections are both consecutive
spans of it, so their cut points together give pieces that each lie in one
token and one section.  A token that crosses a boundary is allotted by a rule:

* ``start``: to the section where it starts,
* ``end``: to the section where it ends,
* ``most``: to the section with most of its bytes, the earlier one if equal.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tributary.llm.bpe import WORD
from tributary.llm.texts import map_texts, worker_state

#: How byte-level vocabularies of this kind split a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space of a length that the library may fail on.
LONG_SPACE = 100_000
BLANK = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")
RULES = ("start", "end", "most")


def allot(token_bytes: np.ndarray, section_bytes: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, given the lengths of both in bytes; the two have one sum.

    Every token counts once.  Empty sections get none.
    """
    tokens, sections = np.cumsum(token_bytes), np.cumsum(section_bytes)
    if rule == "start":
        at = np.searchsorted(sections, tokens - token_bytes, "right")
    elif rule == "end":
        at = np.searchsorted(sections, tokens, "left")
    else:
        cuts = np.union1d(tokens, sections)
        size = np.diff(cuts, prepend=0)
        token, section = np.searchsorted(tokens, cuts), np.searchsorted(sections, cuts)
        best = np.lexsort((section, -size, token))
        best = best[(np.diff(token[best], prepend=-1) > 0) & (size[best] > 0)]
        at = section[best]
    return np.bincount(at, minlength=len(sections))


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a whole text.

    The library's own split into words fails on very long white space, so a text that
    holds such a stretch is split here.
    """
    if len(text) < LONG_SPACE or not BLANK.search(text):
        return encoding.encode_ordinary(text)
    return [i for word in WORD.findall(text) for i in encoding._encode_single_piece(word)]


def lines(text: str) -> list[str]:
    """The lines of a text, each with its line feed."""
    parts = text.split("\n")
    return [p + "\n" for p in parts[:-1]] + ([parts[-1]] if parts[-1] or len(parts) == 1 else [])


def count_tokens(docs: DataFrame, ranks: str, rule: str = "start", keep: list[str] | None = None,
                 text: str = "text", sections: Callable[[str], list[str]] = lines) -> DataFrame:
    """One row for each section of each document: its place and its tokens.

    ``ranks`` is the path of a byte-level vocabulary as ranked tokens.
    ``sections`` cuts a text into consecutive parts that together are the whole
    text.  Columns: ``keep``, ``section`` (from 1), ``start_char``, ``n_chars``
    and ``n_tokens``; the tokens of a document's sections add up to those of
    the document.  A null or empty text is one empty section.  Texts may be of any
    length; of columns in ``keep``, those named like a new one are replaced.
    """
    if rule not in RULES:
        raise ValueError(f"rule is one of {RULES}, not {rule!r}")
    with open(ranks, "rb") as file:
        source = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(source)
    name = "ranks-" + hashlib.sha256(source).hexdigest()

    def load() -> tuple[tiktoken.Encoding, np.ndarray]:
        known = {base64.b64decode(t): int(r) for t, r in map(bytes.split, shared.value.splitlines())}
        size = np.zeros(max(known.values()) + 1, np.int64)
        size[list(known.values())] = [len(t) for t in known]
        return tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=known, special_tokens={}), size

    def compute(texts: list[str]) -> list[pa.Array]:
        encoding, size = worker_state(name, load)
        counts, chars, offsets = [], [], [0]
        for whole in texts:
            parts = sections(whole)
            chars.append(np.fromiter(map(len, parts), np.int64, len(parts)))
            in_bytes = np.fromiter((len(p.encode()) for p in parts), np.int64, len(parts))
            ids = np.array(encode(encoding, whole), np.int64)
            counts.append(allot(size[ids], in_bytes, rule))
            offsets.append(offsets[-1] + len(parts))
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.cumsum(c) - c for c in chars]), pa.int64()),
             pa.array(np.concatenate(chars), pa.int64()), pa.array(np.concatenate(counts), pa.int64())],
            names=["start_char", "n_chars", "n_tokens"]))]

    part = StructType([StructField(n, LongType()) for n in ("start_char", "n_chars", "n_tokens")])
    counted = map_texts(docs, text, [StructField("_sections", ArrayType(part))], compute, keep)
    kept = [c for c in counted.columns if c != "_sections"
            and c.lower() not in ("section", "start_char", "n_chars", "n_tokens")]
    return counted.select(*[F.col(f"`{c}`") for c in kept], F.posexplode("_sections").alias("_at", "_part")) \
        .select(*[F.col(f"`{c}`") for c in kept], (F.col("_at") + 1).cast(IntegerType()).alias("section"), "_part.*")
