"""Token ids in Arrow files of equal-length sequences.

Documents are encoded in key order, each ends with an end token, and the stream
of ids is cut into sequences of one length.  A file holds record batches of
fixed-size lists: the ids, and a mask that tells ids from the padding of the
file's last sequence.  Every row and every batch but the last has one size, so
a reader maps the file and takes any sequence without copying or scanning.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from tributary.llm.bpe import byte_letters
from tributary.llm.texts import by_file, col, open_shared, saved, slices, worker_state
from tributary.session import new_run_dir

#: Encodings of words that a worker keeps; beyond this it starts anew.
KEPT_WORDS = 600_000


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, each distinct word once.

    For such a tokenizer the ids of a text are those of its words between
    spaces, one after the other.  If it also only composes and lower-cases
    characters and then splits words by a pattern, the parts of plain words go
    straight to its model; all other words take the tokenizer's whole way.
    """

    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {}
        self.pattern = self.plain = None
        rules = json.loads(source)
        changes = [n["type"] for n in (rules["normalizer"] or {}).get("normalizers", [])]
        splits = (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
        if changes == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in splits] == ["Split", "ByteLevel"] \
                and splits[0]["behavior"] == "Removed" and splits[0]["invert"] \
                and not splits[1]["add_prefix_space"] and not splits[1]["use_regex"]:
            self.pattern = regex.compile(splits[0]["pattern"]["Regex"])
            # Latin letters, digits and signs that composing leaves alone and that start no added token
            starts = {t["content"][0] for t in rules["added_tokens"]} | {"\xad", "\u0130"}
            self.plain = re.compile("[" + re.escape("".join(
                c for c in map(chr, chain(range(0x21, 0x7f), range(0xa1, 0x180))) if c not in starts)) + "]+")
            self.letters = {byte: letter for letter, byte in byte_letters().items()}

    def _encode_part(self, part: str) -> bytes:
        name = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
        self.parts[part] = ids = array("I", [t.id for t in self.tokenizer.model.tokenize(name)]).tobytes()
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.words) > KEPT_WORDS:
            self.words, self.parts = {"": b""}, {}
        new = set(chain.from_iterable(split)).difference(self.words)
        if self.plain:
            known, find, plain = self.parts, self.pattern.findall, self.plain.fullmatch
            for word in filter(plain, new):
                self.words[word] = b"".join([known.get(p) or self._encode_part(p) for p in find(word.lower())])
        rest = [word for word in new if word not in self.words]
        for i in range(0, len(rest), 10_000):
            part = rest[i:i + 10_000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False),
                                   strict=True):
                self.words[word] = array("I", found.ids).tobytes()
        get = self.words.__getitem__
        return [b"".join(map(get, words)) for words in split]


class SequenceWriter:
    """Appends ids to an Arrow file of fixed-size sequences and masks."""

    def __init__(self, sink, length: int, batch: int, kind: pa.DataType):
        self.length, self.batch, self.kind = length, batch, kind
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.held = self.total = 0

    def append(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        self.total += len(ids)
        size = self.length * self.batch
        if self.held >= size:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // size * size
            for start in range(0, whole, size):
                self._write(ids[start:start + size], size)
            self.waiting, self.held = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray, size: int) -> None:
        padded = np.zeros(size, self.kind.to_pandas_dtype())
        padded[:len(ids)] = ids
        lists = [pa.FixedSizeListArray.from_arrays(values, self.length)
                 for values in (pa.array(padded), pa.array(np.arange(size) < len(ids)))]
        self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        if self.held:
            self._write(np.concatenate(self.waiting), -(-self.held // self.length) * self.length)
        self.file.close()


class SequenceReader:
    """Random access to the sequences of one file; views, not copies, of a mapped file."""

    def __init__(self, source):
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field("ids").type.list_size
        self.batch = len(self.file.get_batch(0)) if self.file.num_record_batches else 1

    def sequence(self, row: int) -> tuple[np.ndarray, pa.Array]:
        """The ids and the mask of one sequence."""
        batch, row = self.file.get_batch(row // self.batch), row % self.batch
        return (batch.column("ids")[row].values.to_numpy(), batch.column("mask")[row].values)

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` of the file's stream."""
        size, parts = self.length * self.batch, []
        while count > 0:
            column = self.file.get_batch(start // size).column("ids")
            part = column.values.to_numpy()[start % size:start % size + count]
            parts.append(part)
            start, count = start + len(part), count - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.empty(0, np.uint32)])


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None,
                      length: int = 2048, batch: int = 64, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Write the ids of all whole texts in ascending key order; return the index of documents.

    ``tokenizer`` is the path of a tokenizer in JSON that drops white space.
    The index has the key, the ``file`` and the document's position in it
    (``at``), its ``start`` in the whole stream and ``n_tokens`` with the end
    token.  Null texts count as empty; null keys come first and rows of one key
    are in the order of their texts' digests.  Files of failed attempts are in
    no index.
    """
    with open(tokenizer, encoding="utf-8") as file:
        source = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(source)
    name = "words-" + hashlib.sha256(source.encode()).hexdigest()
    size = max(Tokenizer.from_str(source).get_vocab_size(), end_id + 1)
    kind = pa.uint16() if size <= 1 << 16 else pa.uint32()
    folder = folder or new_run_dir(docs.sparkSession, "tokens")
    fields = StructType([StructField("key", docs.schema[key].dataType), StructField("file", StringType()),
                         StructField("shard", IntegerType()), StructField("at", LongType()),
                         StructField("n_tokens", LongType())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        path = f"{folder}/{shard:06d}-{uuid.uuid4().hex}.arrow"
        encoder = worker_state(name, lambda: WordEncoder(shared.value))
        end = np.array([end_id], "<u4").tobytes()
        with open_shared(path, "write") as sink:
            out = SequenceWriter(sink, length, batch, kind)
            for whole in batches:
                for part in slices(whole, 1):
                    at, counts = [], []
                    for ids in encoder.encode([t or "" for t in part.column(1).to_pylist()]):
                        at.append(out.total)
                        out.append(np.frombuffer(ids + end, "<u4").astype(kind.to_pandas_dtype()))
                        counts.append(out.total - at[-1])
                    n = len(at)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array([path] * n, pa.string()), pa.array([shard] * n, pa.int32()),
                         pa.array(at, pa.int64()), pa.array(counts, pa.int64())], names=fields.names)
            out.close()

    ordered = docs.select(col(key).alias("key"), col(text).alias("text"), F.md5(col(text)).alias("digest"))
    index = saved(ordered.repartitionByRange("key", "digest").sortWithinPartitions("key", "digest")
                  .select("key", "text").mapInArrow(write, fields))
    # one row for each file, so this window is small at any size
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("n")).withColumn(
        "base", F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n"))
    return index.join(shards, "shard").select(
        F.col("key").alias(key), "file", "at", (F.col("base") + F.col("at")).alias("start"), "n_tokens")


def read_checksums(index: DataFrame, key: str = "doc_id") -> DataFrame:
    """Each document's key, start, length and the CRC-32 of its ids, read from the files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, opened, reader = None, None, None
        for part in batches:
            sums = []
            for file, at, count in zip(*(part.column(i).to_pylist() for i in (3, 4, 2)), strict=True):
                if file != path:
                    if opened:
                        opened.__exit__(None, None, None)
                    path, opened = file, open_shared(file, "read")
                    reader = SequenceReader(opened.__enter__())
                sums.append(zlib.crc32(reader.ids(at, count).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(part.columns[:3] + [pa.array(sums, pa.int64())], names=names)

    names = [key, "start", "n_tokens", "ids_crc32"]
    source = index.select(key, "start", "n_tokens", "file", "at")
    return by_file(source, "at").mapInArrow(
        read, StructType([source.schema[key], StructField("start", LongType()),
                          StructField("n_tokens", LongType()), StructField("ids_crc32", LongType())]))
