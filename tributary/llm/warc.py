"""Web archives (WARC 1.1) in which each payload is stored once.

Archives are written as compressed records.  To remove repeated payloads only
the records' headers are shuffled, by payload digest: of each group one response
keeps its payload, every other record becomes a revisit that refers to it, and
new archives are written with fresh headers, copying the kept payloads from the
old files by their position.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.texts import by_file, col, open_shared, saved, slices
from tributary.session import new_run_dir

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: One row for each record: where it is stored, and what its header says.
HEADERS = ("file string, at long, length long, id long, url string, date string, digest string, "
           "payload_bytes long, type string")
#: An archive file is closed once it holds this many compressed bytes.
FILE_BYTES = 256 << 20


def record_id(page: int | None, digest: str) -> str:
    """The same record always has the same id, so others can refer to it before it is written."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page}/{digest}')}>"


def pack_record(page: int | None, url: str | None, date: str, digest: str, payload: bytes,
                original: int | None = None, revisit: bool = False) -> bytes:
    """One compressed record: a response, or a revisit of the record of page ``original``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n" \
        if not revisit else "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\s\x00-\x1f\x7f]", lambda m: "".join(
            f"%{b:02X}" for b in m[0].encode()), url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Page-ID": page,
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": record_id(original, digest) if revisit else None,
        "WARC-Refers-To-Page-ID": original if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def read_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def read_members(source) -> Iterator[bytes]:
    """The uncompressed records of an archive, one after the other."""
    waiting = source.read(1 << 20)
    while waiting:
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            if not waiting:
                raise EOFError("the archive ends within a record")
            parts.append(unpacker.decompress(waiting))
            waiting = unpacker.unused_data if unpacker.eof else source.read(1 << 20)
        yield b"".join(parts)
        waiting = waiting or source.read(1 << 20)


class _Archives:
    """Writes records to files of bounded size below a folder."""

    def __init__(self, folder: str):
        self.folder, self.opened, self.sink = folder, None, None
        self.path, self.at = "", 0

    def add(self, record: bytes) -> tuple[str, int, int]:
        if self.sink is None or self.at >= FILE_BYTES:
            self.close()
            self.path, self.at = f"{self.folder}/{uuid.uuid4().hex}.warc.gz", 0
            self.opened = open_shared(self.path, "write")
            self.sink = self.opened.__enter__()
        self.sink.write(record)
        place = self.path, self.at, len(record)
        self.at += len(record)
        return place

    def close(self) -> None:
        if self.sink is not None:
            self.opened.__exit__(None, None, None)
            self.sink = None


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
                                      schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64()}
    return pa.schema([(n, kinds[k]) for n, k in (field.split() for field in ddl.split(", "))])


def write_archives(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                   folder: str | None = None) -> DataFrame:
    """Write every page as a response record; return the records' headers (``HEADERS``).

    The payload is the page's text in UTF-8; a null text has an empty one.
    """
    folder = folder or new_run_dir(pages.sparkSession, "warc")
    date, schema = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), _arrow(HEADERS)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Archives(folder)
        for batch in batches:
            for part in slices(batch, 2):
                rows = []
                for page, address, payload in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    payload = payload or b""
                    digest = hashlib.sha1(payload).hexdigest()
                    place = out.add(pack_record(page, address, date, digest, payload))
                    rows.append((*place, page, address, date, digest, len(payload), "response"))
                yield _rows(rows, schema)
        out.close()

    return saved(pages.select(col(key).cast("long").alias("id"), col(url).alias("url"),
                              col(html).cast("binary").alias("html")).mapInArrow(write, HEADERS))


def resolve_revisits(headers: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """``headers`` with ``original``: the page whose response holds the payload of a revisit.

    Of the responses with one payload of at least ``least_bytes``, that with the
    largest page id stays (all rows of it, if repeated) and every other record
    is a revisit of it.  Smaller payloads stay where they are: ``original`` is null.
    """
    kept = headers.where((F.col("type") == "response") & (F.col("payload_bytes") >= least_bytes)) \
        .groupBy("digest").agg(F.max("id").alias("kept"))
    return headers.join(kept, "digest", "left").withColumn(
        "original", F.when((F.col("payload_bytes") >= least_bytes) & ~F.col("id").eqNullSafe(F.col("kept")),
                           F.col("kept")))


def rewrite_archives(resolved: DataFrame, folder: str | None = None) -> DataFrame:
    """Write new archives of resolved headers; return the names of the files."""
    folder, names = folder or new_run_dir(resolved.sparkSession, "warc"), _arrow("file string")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, opened, source, path, files = _Archives(folder), None, None, None, set()
        for batch in batches:
            for file, at, length, page, url, date, digest, original in zip(
                    *(c.to_pylist() for c in batch.columns), strict=True):
                payload = b""
                if original is None:
                    if file != path:
                        if opened:
                            opened.__exit__(None, None, None)
                        path, opened = file, open_shared(file, "read")
                        source = opened.__enter__()
                    source.seek(at)
                    payload = read_record(zlib.decompress(source.read(length), wbits=31))[1]
                files.add(out.add(pack_record(page, url, date, digest, payload, original, original is not None))[0])
        out.close()
        yield _rows([(f,) for f in sorted(files)], names)

    source = resolved.select("file", "at", "length", "id", "url", "date", "digest", "original")
    return saved(by_file(source, "at").mapInArrow(write, "file string"))


def read_archives(files: DataFrame) -> DataFrame:
    """Every record of the named files: ``id, url, payload_bytes, digest, type, refers_to``.

    A response's size and digest are those of the payload read; a revisit gets
    its size from the response that it is joined to.
    """
    ddl = "id long, url string, payload_bytes long, digest string, type string, refers_to long"
    schema = _arrow(ddl)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def number(text: str | None) -> int | None:
            return None if text is None else int(text)

        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows = []
                with open_shared(file, "read") as source:
                    for data in read_members(source):
                        head, payload = read_record(data)
                        first = head["WARC-Type"] == "response"
                        digest = hashlib.sha1(payload).hexdigest() if first else \
                            base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        rows.append((number(head.get("WARC-Page-ID")), head.get("WARC-Target-URI"),
                                     len(payload) if first else None, digest, head["WARC-Type"],
                                     number(head.get("WARC-Refers-To-Page-ID"))))
                        if len(rows) == 10_000:
                            yield _rows(rows, schema)
                            rows = []
                yield _rows(rows, schema)

    records = saved(by_file(files).mapInArrow(read, ddl))
    sizes = records.where("type = 'response'").groupBy("digest").agg(F.max("payload_bytes").alias("size"))
    revisits = records.where("type = 'revisit'").join(sizes, "digest", "left") \
        .withColumn("payload_bytes", F.col("size")).select(records.columns)
    return records.where("type = 'response'").unionAll(revisits)
