"""Versioned lake tables on plain Parquet.

A table folder holds

* ``data/_version=N/`` -- the rows a write added.  A *full* version holds the
  whole table, an *append* only its new rows; a *delta* holds one key image per
  key it changed; a *withdrawal* has no rows and takes one earlier delta back;
  an *erasure* has none either and tells that rows were removed for good.
* ``commits/`` -- one small row per committed version: number, commit time,
  snapshot id, parent id, source file, row count and merge statistics.

A version is visible only once its commit row exists, so an interrupted
write never shows.  Writes use dynamic partition overwrite, so retrying a
version replaces its own files and nothing else.

Reading version ``v`` starts from the latest full version at or before
``v`` that holds no delta withdrawn by then, adds the rows appended since and
overlays the newest key image of every key: each row that is older than the image
takes its values (nulls included), and a key with no older row is inserted once.  Writes cost the size of the change; reads
cost the rows since the last full version, which :func:`compact` resets.
This assumes one writer per table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, Row, SparkSession, functions as F, types as T

from tributary.operators.erase import erase_rows

VERSION_COL = "_version"

COMMIT_SCHEMA = T.StructType([
    T.StructField("version_no", T.IntegerType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("lines", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("source_keys", T.LongType()),
    T.StructField("updated", T.LongType()),
    T.StructField("inserted", T.LongType()),
])


class VersionError(ValueError):
    """A version or point in time that no committed write made."""


def _paths(table_dir: str) -> tuple[str, str, str]:
    return f"{table_dir}/data", f"{table_dir}/commits", f"{table_dir}/schema"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def create_table(spark: SparkSession, table_dir: str, schema: T.StructType,
                 partition_by: list[str] | None = None) -> None:
    """Create the empty typed table if it is missing (an empty Parquet schema file)."""
    _, _, schema_dir = _paths(table_dir)
    if _exists(spark, schema_dir):
        return
    empty = spark.createDataFrame([], schema)
    empty.coalesce(1).write.mode("overwrite").parquet(schema_dir)
    if partition_by:
        spark.createDataFrame([(",".join(partition_by),)], "partition_by string") \
            .coalesce(1).write.mode("overwrite").parquet(f"{table_dir}/layout")


def table_schema(spark: SparkSession, table_dir: str) -> T.StructType:
    """The declared row schema of the versioned table."""
    return spark.read.parquet(_paths(table_dir)[2]).schema


def read_commits(spark: SparkSession, table_dir: str) -> DataFrame:
    """The commit log: one row per committed version, with its statistics."""
    commits_dir = _paths(table_dir)[1]
    if not _exists(spark, commits_dir):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return spark.read.schema(COMMIT_SCHEMA).parquet(commits_dir)


def _commit_rows(spark: SparkSession, table_dir: str) -> list:
    # The commit log is metadata: one small row per version.
    return sorted(read_commits(spark, table_dir).collect(), key=lambda r: r.version_no)


def list_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per committed write: number, commit time, ids, source file and row count."""
    return (read_commits(spark, table_dir)
            .select("version_no", "committed_at", "snapshot_id", "parent_id",
                    "source_file", "row_count"))


def _snapshot_id(table_dir: str, version_no: int, committed_at: dt.datetime) -> int:
    import hashlib
    digest = hashlib.sha256(f"{table_dir}|{version_no}|{committed_at.isoformat()}".encode()).digest()
    return int.from_bytes(digest[:8], "big") & 0x7FFFFFFFFFFFFFFF


def _now(after: dt.datetime | None) -> dt.datetime:
    # times keep their zone: a naive one would be read as the driver's local time
    now = dt.datetime.now(dt.timezone.utc)
    after = after and after.astimezone(dt.timezone.utc)
    if after is not None and now <= after:
        now = after + dt.timedelta(microseconds=1)
    return now


def _append_commits(spark: SparkSession, table_dir: str, rows: list[dict]) -> None:
    df = spark.createDataFrame([tuple(r.get(f.name) for f in COMMIT_SCHEMA.fields) for r in rows],
                               COMMIT_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(_paths(table_dir)[1])


def _write_versions(df: DataFrame, table_dir: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(VERSION_COL).parquet(_paths(table_dir)[0]))


def commit_full(spark: SparkSession, table_dir: str, rows: DataFrame,
                source_file: str | None = None, row_count: int | None = None) -> int:
    """Write ``rows`` as the whole table at a new version and commit it.

    The row count is observed while the rows are written, not counted in a
    separate pass.
    """
    return _commit_rows_of(spark, table_dir, rows, "full", source_file, row_count)


def commit_append(spark: SparkSession, table_dir: str, rows: DataFrame, **statistics: int) -> int:
    """Add ``rows`` to the table at a new version; the first write of a table is a full version.

    ``statistics`` are further columns of the commit row, such as ``lines`` and ``rejected``.
    """
    first = not _commit_rows(spark, table_dir)
    return _commit_rows_of(spark, table_dir, rows, "full" if first else "append", None, None, **statistics)


def next_version(spark: SparkSession, table_dir: str) -> int:
    """The number that the next commit will get."""
    commits = _commit_rows(spark, table_dir)
    return commits[-1].version_no + 1 if commits else 1


def _commit_rows_of(spark: SparkSession, table_dir: str, rows: DataFrame, kind: str,
                    source_file: str | None, row_count: int | None, **statistics: int) -> int:
    commits = _commit_rows(spark, table_dir)
    last = commits[-1] if commits else None
    version = (last.version_no + 1) if last else 1
    seen = Observation("rows")
    counted = rows.observe(seen, F.count(F.lit(1)).alias("rows"))
    _write_versions(counted.withColumn(VERSION_COL, F.lit(version)), table_dir)
    if row_count is None:
        row_count = int(seen.get.get("rows", 0) or 0) + (last.row_count if kind == "append" else 0)
    at = _now(last.committed_at if last else None)
    _append_commits(spark, table_dir, [{
        "version_no": version, "committed_at": at,
        "snapshot_id": _snapshot_id(table_dir, version, at),
        "parent_id": last.snapshot_id if last else None, "kind": kind,
        "source_file": source_file, "row_count": row_count, **statistics}])
    return version


def commit_deltas(spark: SparkSession, table_dir: str, images: DataFrame,
                  stats: list[dict]) -> list[int]:
    """Commit several delta versions written in one job.

    ``images`` carries ``_version`` (already numbered after the last commit);
    ``stats`` holds one dict per new version, in order, with its
    ``version_no``, ``source_file``, ``row_count`` and merge counts.  All data
    is written first, then the commit rows, each one microsecond after the
    previous so commit times strictly increase with the version number.
    """
    commits = _commit_rows(spark, table_dir)
    last = commits[-1] if commits else None
    # a file for each version and task would be many small ones; large versions are still split
    _write_versions(images.hint("rebalance", VERSION_COL), table_dir)
    rows = []
    prev_at = last.committed_at if last else None
    prev_id = last.snapshot_id if last else None
    for s in stats:
        at = _now(prev_at)
        sid = _snapshot_id(table_dir, s["version_no"], at)
        rows.append(dict(s, committed_at=at, snapshot_id=sid, parent_id=prev_id, kind="delta"))
        prev_at, prev_id = at, sid
    if rows:
        _append_commits(spark, table_dir, rows)
    return [s["version_no"] for s in stats]


def _data(spark: SparkSession, table_dir: str) -> DataFrame:
    schema = table_schema(spark, table_dir)
    full = T.StructType(schema.fields + [T.StructField(VERSION_COL, T.IntegerType())])
    data_dir = _paths(table_dir)[0]
    if not _exists(spark, data_dir):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(data_dir)


def overlay(base: DataFrame, images: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Apply the newest key image per key to the rows of ``base`` that are older; both carry ``_version``.

    An older row with the image's key takes its values, nulls included; a key
    without a row older than its first image is inserted once; other rows stay.  The
    newest image per key comes from a ``max_by`` aggregation, which combines
    partially on each task, so a hot key shrinks before the shuffle.  The
    update is a left join of base rows to one image per key, so repeated base
    rows stay repeated and AQE can split a skewed key on the base side.
    """
    values = F.struct(*[c for c in columns if c != key])
    latest = images.groupBy(key).agg(F.max_by(values, F.col(VERSION_COL)).alias("_img"),
                                     F.min(VERSION_COL).alias("_first"), F.max(VERSION_COL).alias("_last"))
    joined = base.join(latest, key, "left")
    newer = F.col("_last") > F.col(VERSION_COL)
    updated = joined.select(*[
        (F.col(key) if c == key else F.when(newer, F.col(f"_img.{c}")).otherwise(F.col(c))).alias(c)
        for c in columns])
    # One row per base key: combined per task first, so a key repeated on many base rows is one row
    # per task before the shuffle (the anti join's right side cannot be split for skew).
    oldest = base.groupBy(F.col(key).alias("_k")).agg(F.min(VERSION_COL).alias("_oldest"))
    inserts = latest.join(oldest, (F.col(key) == F.col("_k")) & (F.col("_oldest") < F.col("_first")),
                          "left_anti").select(
        *[(F.col(key) if c == key else F.col(f"_img.{c}")).alias(c) for c in columns])
    return updated.unionByName(inserts)


def _layers(commits: list, v: int) -> tuple[list[int], list[int]]:
    """The versions that make up the table at ``v``: those with whole rows, and those with key images."""
    upto = [c for c in commits if c.version_no <= v]
    delta_of = {c.source_file: c.version_no for c in upto if c.kind == "delta"}
    gone = {delta_of[c.source_file]: c.version_no for c in upto if c.kind == "withdrawal"}
    # a full version written between a delta and its withdrawal still holds what was withdrawn
    full = max(c.version_no for c in upto if c.kind == "full"
               and not any(delta < c.version_no < at for delta, at in gone.items()))
    # a write that failed may have left files at the number of a version that has no rows of its own
    blank = {c.version_no for before, c in zip([None, *upto], upto, strict=False)
             if c.kind == "full" and c.row_count == 0 or c.kind == "delta" and c.source_keys == 0
             or c.kind == "append" and c.row_count == before.row_count} | set(gone)
    later = [c for c in upto if c.version_no > full and c.version_no not in blank]
    return ([full] * (full not in blank) + [c.version_no for c in later if c.kind == "append"],
            [c.version_no for c in later if c.kind == "delta"])


def read_version(spark: SparkSession, table_dir: str, key: str,
                 version: int | None = None) -> DataFrame:
    """The table as it stood right after ``version`` (the latest when None)."""
    commits = _commit_rows(spark, table_dir)
    if not commits:
        if version is None:
            return spark.createDataFrame([], table_schema(spark, table_dir))
        raise VersionError(f"table has no version {version}")
    v = commits[-1].version_no if version is None else int(version)
    if v not in {c.version_no for c in commits}:
        raise VersionError(f"table has no version {v}")
    return _replay(spark, table_dir, key, *_layers(commits, v))


def _replay(spark: SparkSession, table_dir: str, key: str, rows: list[int], images: list[int]) -> DataFrame:
    columns = table_schema(spark, table_dir).fieldNames()
    data = _data(spark, table_dir)
    base = data.filter(F.col(VERSION_COL).isin(rows))
    if not images:
        return base.select(*columns)
    return overlay(base, data.filter(F.col(VERSION_COL).isin(images)), key, columns)


def keys_at(spark: SparkSession, table_dir: str, key: str, version: int | None = None) -> DataFrame:
    """Distinct keys of the table at ``version`` (the latest when None).

    They are the keys of the versions that make the table up: a scan of one
    column of the pruned partitions, no overlay.
    """
    commits = _commit_rows(spark, table_dir)
    if not commits:
        return spark.createDataFrame([], table_schema(spark, table_dir)).select(key)
    rows, images = _layers(commits, commits[-1].version_no if version is None else int(version))
    return _data(spark, table_dir).filter(F.col(VERSION_COL).isin(rows + images)).select(key).distinct()


def withdraw(spark: SparkSession, table_dir: str, key: str, source_file: str) -> int:
    """Commit the table as if ``source_file`` had never been merged, as one new version; returns its number.

    Only the commit log grows: values that the file overwrote come back unless a
    later file replaced them.  Earlier versions read as before, and as the log still
    names the file, later merges do not apply it again.  A file that was never merged,
    or is withdrawn already, is an error and changes nothing.
    """
    commits = _commit_rows(spark, table_dir)
    kinds = [c.kind for c in commits if c.source_file == source_file]
    if kinds != ["delta"]:
        raise VersionError(f"{source_file} is not merged into the table")
    last = commits[-1]
    at, version = _now(last.committed_at), last.version_no + 1
    row = {"version_no": version, "committed_at": at, "snapshot_id": _snapshot_id(table_dir, version, at),
           "parent_id": last.snapshot_id, "kind": "withdrawal", "source_file": source_file}
    planned = [*commits, Row(**row)]
    row["row_count"] = _replay(spark, table_dir, key, *_layers(planned, version)).count()
    _append_commits(spark, table_dir, [row])
    return version


def erase(spark: SparkSession, table_dir: str, key: str, keys: DataFrame) -> None:
    """Take all rows of ``keys`` out of every version of the table.

    If the current table got shorter, a version without data of its own records its
    new row count; the counts of earlier versions tell what was committed then.
    """
    erase_rows(_data(spark, table_dir), _paths(table_dir)[0], VERSION_COL, key, keys)
    commits = _commit_rows(spark, table_dir)
    if not commits:
        return
    last, rows = commits[-1], read_version(spark, table_dir, key).count()
    if rows != last.row_count:
        at, version = _now(last.committed_at), last.version_no + 1
        _append_commits(spark, table_dir, [{
            "version_no": version, "committed_at": at, "snapshot_id": _snapshot_id(table_dir, version, at),
            "parent_id": last.snapshot_id, "kind": "erasure", "row_count": rows}])


def version_at(spark: SparkSession, table_dir: str, at: dt.datetime) -> int:
    """The version with the greatest commit time at or before ``at``."""
    at = at.astimezone(dt.timezone.utc)
    eligible = [c for c in _commit_rows(spark, table_dir) if c.committed_at.astimezone(dt.timezone.utc) <= at]
    if not eligible:
        raise VersionError(f"no version committed at or before {at}")
    return eligible[-1].version_no


def read_as_of(spark: SparkSession, table_dir: str, key: str, at: dt.datetime) -> DataFrame:
    """The table as it stood at time ``at``."""
    return read_version(spark, table_dir, key, version_at(spark, table_dir, at))


def compact(spark: SparkSession, table_dir: str, key: str) -> int:
    """Write the current state as a full version; older versions stay readable.

    The current state is materialised before it is written, because the new
    version's folder sits inside the folder the read scans.
    """
    commits = _commit_rows(spark, table_dir)
    if not commits:
        raise VersionError("nothing to compact")
    current = read_version(spark, table_dir, key)
    staged = f"{table_dir}/_compaction/{commits[-1].version_no}"
    current.write.mode("overwrite").parquet(staged)
    rows = spark.read.parquet(staged)
    return commit_full(spark, table_dir, rows, row_count=commits[-1].row_count)


__all__ = ["COMMIT_SCHEMA", "VERSION_COL", "VersionError", "commit_append", "commit_deltas", "commit_full",
           "compact", "create_table", "erase", "list_versions", "overlay",
           "keys_at", "next_version", "read_as_of", "read_catalog_version", "read_commits", "read_version", "table_schema",
           "version_at", "withdraw"]


def read_catalog_version(spark: SparkSession, table: str, version: int | None = None,
                         at: dt.datetime | None = None) -> DataFrame:
    """A catalog table as of a snapshot id or a time, for table formats that keep versions.

    Spark's ``VERSION AS OF`` / ``TIMESTAMP AS OF``; the versioned Parquet
    tables above give the same reads where no such format is available.
    """
    if version is not None:
        return spark.sql(f"SELECT * FROM {table} VERSION AS OF {int(version)}")
    if at is not None:
        return spark.sql(f"SELECT * FROM {table} TIMESTAMP AS OF '{at.isoformat(sep=' ')}'")
    return spark.table(table)
