"""Shared helpers: whole texts through Arrow tasks, and files in the shared folder."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tributary.session import new_run_dir

#: Text bytes turned into Python objects at once; one longer text is still taken whole.
SLICE_BYTES = 4 << 20


def col(name: str) -> Column:
    """The column called ``name``, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def saved(df: DataFrame) -> DataFrame:
    """``df`` as a table written to the session's shared folder and read back.

    Cuts the lineage, so a lost executor recomputes nothing before this point,
    and gives later joins the table's true size.
    """
    path = new_run_dir(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_file(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with the rows of each ``file`` in one task, in ``order``.

    The number of partitions is given, as Spark would merge these few bytes of
    names into one task, which would then read all the files.
    """
    count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(count, "file").sortWithinPartitions("file", *order)


def worker_state(name: str, make: Callable):
    """What ``make`` returns, kept by a Python worker from one task to the next.

    Task functions arrive by value, so their own module globals are new in each task.
    """
    kept = sys.__dict__.setdefault("_tributary_state", {})
    if name not in kept:
        kept[name] = make()
    return kept[name]


def slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in consecutive pieces of about ``SLICE_BYTES`` of text each."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
    start = size = 0
    for i, length in enumerate(lengths):
        if size and size + length > SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += length
    if start < len(lengths):
        yield batch.slice(start)


def map_texts(df: DataFrame, text: str, fields: list[StructField],
              compute: Callable[[list[str]], list[pa.Array]],
              keep: list[str] | None = None) -> DataFrame:
    """``keep`` (default: all columns) plus the columns that ``compute`` makes of the texts.

    ``compute`` gets a list of whole texts (null as empty) and returns one
    array for each of ``fields``.  A new column replaces one of the same name.
    """
    made = {f.name.lower() for f in fields}
    kept = [f for f in df.schema if f.name.lower() not in made
            and (keep is None or f.name in keep)]
    n = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, n):
                texts = [t or "" for t in part.column(n).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    part.columns[:n] + compute(texts),
                    names=[f.name for f in kept] + [f.name for f in fields])

    source = df.select(*[col(f.name) for f in kept], col(text).alias(free_name(df, "_whole_text")))
    return source.mapInArrow(run, StructType(kept + fields))


def filter_texts(df: DataFrame, text: str, keeps: Callable[[list[str]], list[bool]]) -> DataFrame:
    """The rows whose whole text (null as empty) ``keeps`` accepts, all columns unchanged."""
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                mask = keeps([t or "" for t in part.column(at).to_pylist()])
                yield part.filter(pa.array(mask, pa.bool_()))

    return df.mapInArrow(run, df.schema)


def grouped(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[tuple]]:
    """Rows of sorted batches, one list for each run of equal values in the first ``keys`` columns."""
    rows: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if rows and rows[-1][:keys] != row[:keys]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


@contextmanager
def open_shared(path: str, mode: str):
    """A file of the shared folder by its full URI, for ``"read"`` or ``"write"``.

    Local files open memory-mapped, so that reads copy nothing.
    """
    store, name = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") \
        else (fs.LocalFileSystem(), path)
    if mode == "write":
        store.create_dir(name.rpartition("/")[0], recursive=True)
        handle = store.open_output_stream(name, compression=None)
    elif isinstance(store, fs.LocalFileSystem):
        handle = pa.memory_map(name)
    else:
        handle = store.open_input_file(name)
    with handle:
        yield handle
