"""Toxicity by compression distance.

Two zstandard dictionaries are made: one is trained on ordinary text, one holds
the words and word beginnings that set toxic text apart.  Every text is cut into
short windows of whole words and each window is compressed twice, with the
ordinary dictionary alone and with the toxic one behind it.  Where toxic words
occur, the second result is shorter.  How much shorter counts is calibrated on
ordinary windows, and a logistic curve turns the share of such windows into a
score from 0 to 1.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from tributary.llm.texts import filter_texts, map_texts

WORDS = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, the window threshold and the score's curve."""

    ordinary: bytes
    toxic: bytes
    threshold: int
    weights: tuple[float, float, float]
    window: int = 128

    def scorer(self):
        """A function from a list of texts to their scores; make one for each task."""
        if not self.toxic:
            base = 1 / (1 + math.exp(-self.weights[0]))
            return lambda texts: np.full(len(texts), base)
        gain = _gain(self.ordinary, self.toxic, self.window)
        return lambda texts: _curve(_features([gain(t) for t in texts], self.threshold),
                                    np.array(self.weights))


def _windows(text: str, size: int) -> list[bytes]:
    """The text's lower-case words, each between two spaces, in pieces of at most ``size`` bytes.

    Only a word that is longer than a piece is cut.
    """
    data = f" {' '.join(WORDS.findall(text.lower()))} ".encode("utf-8", "replace")
    parts, start = [], 0
    while start < len(data) - 1:
        end = data.rfind(b" ", start + 1, start + size)
        parts.append(data[start:end + 1] if end > 0 else data[start:start + size])
        start = end if end > 0 else start + size
    return parts or [b""]


def _gain(ordinary: bytes, toxic: bytes, window: int):
    """Function from a text to the bytes that the toxic dictionary saves in each window."""
    # a target length above 0 leaves literals as they are, so that only matches change the size
    how = zstandard.ZstdCompressionParameters.from_level(
        1, strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=6, hash_log=20,
        write_content_size=False, write_dict_id=False)

    def packer(content: bytes) -> zstandard.ZstdCompressor:
        held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(compression_params=how)
        return zstandard.ZstdCompressor(compression_params=how, dict_data=held)

    plain, both = packer(ordinary).compress, packer(ordinary + toxic).compress

    def gain(text: str) -> np.ndarray:
        return np.array([len(plain(p)) - len(both(p)) for p in _windows(text, window)])

    return gain


def _features(gains: list[np.ndarray], threshold: int) -> np.ndarray:
    share = np.array([(g >= threshold).mean() for g in gains])
    mean = np.array([max(g.mean(), 0.0) for g in gains])
    return np.stack([np.ones(len(gains)), np.log1p(100 * share), np.log1p(10 * mean)], axis=1)


def _curve(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def _fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = _curve(x, w)
        slope = x.T @ (y - p) - ridge * w
        bend = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _beginnings(text: str) -> set[str]:
    """The text's words of three letters or more, and their beginnings of 4 to 16 letters."""
    words = {w for w in WORDS.findall(text.lower()) if len(w) > 2}
    return words | {w[:n] for w in words for n in range(4, min(len(w), 17))}


def _telling_words(toxic: list[str], ordinary: list[str], least: int = 3, cut: float = 5.0) -> list[str]:
    """Words and word beginnings that are significantly over-represented in toxic texts.

    Significance is the two-sample z value of the shares of distinct texts with
    the word, so copies of one text add nothing.  Of a word and its beginnings
    only the most significant one is returned.
    """
    toxic, ordinary = list(set(toxic)), list(set(ordinary))
    n, m = len(toxic), len(ordinary)
    a = {w: c for w, c in Counter(w for t in toxic for w in _beginnings(t)).items() if c >= least}
    b = Counter(w for t in ordinary for w in _beginnings(t) if w in a)
    z = {}
    for word, count in a.items():
        p = (count + b[word]) / (n + m)
        z[word] = (count / n - b[word] / m) / math.sqrt(p * (1 - p) * (1 / n + 1 / m) + 1e-9)
    telling: list[str] = []
    for word in sorted((w for w, v in z.items() if v >= cut), key=lambda w: (-z[w], -len(w), w)):
        if not any(word.startswith(w) or w.startswith(word) for w in telling):
            telling.append(word)
    return telling


def _dictionary(size: int, samples: list[bytes]) -> bytes:
    """A trained dictionary's content, or the samples themselves if they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=32, d=6).as_bytes()
    except (zstandard.ZstdError, MemoryError, ValueError):
        return b"".join(samples)[-size:]


def fit_texts(toxic: list[str], ordinary: list[str], log_odds: float | None = None) -> ToxicityModel:
    """Train a model on two lists of texts.

    ``log_odds`` is the log of toxic to ordinary texts in the population; the
    default is that of the lists.  With no telling word every score is that
    base rate.
    """
    sampled = math.log((len(toxic) + 0.5) / (len(ordinary) + 0.5))
    log_odds = sampled if log_odds is None else log_odds
    words = _telling_words(toxic, ordinary) if toxic and ordinary else []
    if not words:
        return ToxicityModel(b"", b"", 1, (log_odds, 0.0, 0.0))
    base = _dictionary(1 << 16, [w for t in ordinary for w in _windows(t, 256)])
    # zstandard surely finds every third place of a dictionary, so the words stand there at three offsets
    special = f" {' '.join(words)} ".encode()
    special = (special + b" " * ((1 - len(special)) % 3)) * 3
    gain = _gain(base, special, ToxicityModel.window)
    quiet, loud = [gain(t) for t in ordinary], [gain(t) for t in toxic]
    # the smallest saving that at most one ordinary window in a thousand shows
    threshold = max(2, int(np.quantile(np.concatenate(quiet), 0.999)) + 1)
    x = _features(quiet + loud, threshold)
    w = _fit_curve(x, np.array([0.0] * len(quiet) + [1.0] * len(loud)))
    return ToxicityModel(base, special, threshold, (w[0] + log_odds - sampled, w[1], w[2]))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 2000,
        key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Train on a bounded sample: up to ``max_rows`` labelled texts of each class.

    The sample is the rows of ``labels`` with the smallest hashed keys;
    their texts are used whole.  Rows with a null key, label or text are not used.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)) \
        .groupBy(key).agg(F.max(label).alias("_label"))
    counts = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    sides: dict[int, list[str]] = {}
    for side in (1, 0):
        picked = known.where(F.col("_label") == side).orderBy(F.xxhash64(key), key).limit(max_rows)
        rows = docs.select(key, F.col(text).alias("_text")) \
            .join(F.broadcast(picked), key).where(F.col("_text").isNotNull()) \
            .dropDuplicates([key]).collect()
        sides[side] = [r["_text"] for r in sorted(rows, key=lambda r: r[key])]
    odds = math.log((counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 0.5))
    return fit_texts(sides[1], sides[0], odds)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score",
          keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the score of each whole text; null counts as empty."""
    held: list = []

    def compute(texts: list[str]) -> list[pa.Array]:
        if not held:
            held.append(model.scorer())
        return [pa.array(held[0](texts), pa.float64())]

    return map_texts(docs, text, [StructField(name, DoubleType())], compute, keep)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text",
               cut: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose score is below ``cut``, columns unchanged."""
    held: list = []

    def keeps(texts: list[str]) -> list[bool]:
        if not held:
            held.append(model.scorer())
        return list(held[0](texts) < cut)

    return filter_texts(docs, text, keeps)
