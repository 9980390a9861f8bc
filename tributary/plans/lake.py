"""The customer lake: load seed files, merge later files as versions, read any version.

Landed customer files arrive per folder; the first file of a folder seeds
the table and every later file is an update, applied in landing order.
The table keeps one version per write (see :mod:`tributary.operators.versions`),
so any earlier state can be read back and reports can be pinned to one.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.operators import versions as V
from tributary.operators.landed import parse_customer_lines, parse_purchase_lines
from tributary.operators.ordered import with_position
from tributary.operators.tables import (append_by_name, create_plain_table, read_plain_table,
                                        read_partitioned, write_partitioned)
from tributary.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_COLUMNS, CUSTOMER_SCHEMA, PURCHASE_COLUMNS
from tributary.session import checkpointed, new_run_dir, use_utc
from tributary.sources.files import file_list, folder_of, seed_files
from tributary.sources.tables import read_table
from pyspark.sql import types as T

KEY = "cust_id"

TRANSACTIONS_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c == "cust_id" else T.StringType()) for c in PURCHASE_COLUMNS])


def _quarantine(parsed: DataFrame, path: str) -> None:
    (parsed.filter(~F.col("valid")).select("file_name", "line_no", "line")
     .write.mode("append").parquet(path))


def _write_beside(rows: DataFrame, path: str) -> None:
    """Write rows that count once their table version is committed; a retried version replaces its own."""
    (rows.hint("rebalance", V.VERSION_COL).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(V.VERSION_COL).parquet(path))


def _read_beside(spark: SparkSession, path: str, columns: str, committed: DataFrame) -> DataFrame:
    if not V._exists(spark, path):
        return spark.createDataFrame([], columns)
    rows = spark.read.schema(f"{columns}, {V.VERSION_COL} int").parquet(path)
    return rows.join(committed.select(F.col("version_no").alias(V.VERSION_COL)), V.VERSION_COL, "left_semi") \
        .drop(V.VERSION_COL)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """The invalid lines of all committed files: ``file_name, line_no, line``, each once."""
    return _read_beside(spark, f"{table_dir}/_quarantine", "file_name string, line_no bigint, line string",
                        V.read_commits(spark, table_dir).filter("rejected > 0"))


def applied_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Names of all files that a committed version loaded or merged."""
    commits = V.read_commits(spark, table_dir)
    loads = commits.filter("kind in ('full', 'append') and lines is not null")
    return _read_beside(spark, f"{table_dir}/_loaded", "file_name string", loads).unionAll(
        commits.filter("source_file is not null").select("source_file")).distinct()


def _new_seed_files(files: DataFrame, applied: DataFrame) -> DataFrame:
    """The first file of each folder that has no applied file yet."""
    known = applied.select(folder_of().alias("folder")).distinct()
    return seed_files(files.join(known, "folder", "left_anti"))


def _parsed(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The parsed lines of ``files``, written to shared storage as several steps read them."""
    parsed = parse_customer_lines(lines.join(files.select("file_name"), "file_name", "left_semi"))
    return checkpointed(parsed.withColumns({
        "line": F.when(~F.col("valid"), F.col("line")), "line_no": F.col("line_no").cast("bigint")}))


def load_seed_files(spark: SparkSession, lines: DataFrame, table_dir: str) -> int | None:
    """Create the customer table if missing and append the seed file of every new folder as one write.

    Returns the committed version, or None if no folder is new.  Invalid lines are
    set aside with their file and line number (see :func:`read_quarantine`); they and
    the names of the loaded files count only once the version is committed, so a
    load that failed can be run again.
    """
    V.create_table(spark, table_dir, CUSTOMER_SCHEMA)
    version = F.lit(V.next_version(spark, table_dir)).alias(V.VERSION_COL)
    seeds = checkpointed(_new_seed_files(file_list(lines), applied_files(spark, table_dir)))
    if seeds.isEmpty():
        return None
    parsed = _parsed(lines, seeds)
    count = parsed.agg(F.count("*").alias("lines"), F.count_if(~F.col("valid")).alias("rejected")).first()
    _write_beside(parsed.filter(~F.col("valid")).select("file_name", "line_no", "line", version),
                  f"{table_dir}/_quarantine")
    _write_beside(seeds.select("file_name", version), f"{table_dir}/_loaded")
    return V.commit_append(spark, table_dir, parsed.filter(F.col("valid")).select(*CUSTOMER_COLUMNS),
                           **count.asDict())


def pending_files(lines: DataFrame, applied: DataFrame) -> DataFrame:
    """Files still to be merged, in apply order (landed_at, file_name), from 1.

    These are all but the applied ones and the seed files of new folders.  The
    numbering is a distributed global position over the distinct file list, so
    even a very long list is never sorted in one task.
    """
    files = file_list(lines)
    pending = files.join(_new_seed_files(files, applied), "file_name", "left_anti") \
        .join(applied, "file_name", "left_anti")
    return with_position(pending.select("file_name", "landed_at"), ["landed_at", "file_name"], "seq")


def merge_files(spark: SparkSession, lines: DataFrame, table_dir: str) -> list[int]:
    """Apply every new non-seed file in landing order, committing one version per file.

    Per file a key keeps its valid line with the highest line_no; every table
    row with that key then takes all of that line's values (nulls included)
    and a new key is inserted once.  All files' key images are written in one
    job, partitioned by version, then committed in order; a failed job
    commits nothing, so the table and its quarantine are unchanged.
    """
    commits = V._commit_rows(spark, table_dir)
    if not commits:
        raise V.VersionError("load the table before merging")
    order = checkpointed(
        pending_files(lines, applied_files(spark, table_dir))
        .select("file_name", (F.col("seq") + commits[-1].version_no).cast("int").alias(V.VERSION_COL)))
    if order.isEmpty():
        return []
    parsed = _parsed(lines, order).join(order, "file_name")
    _write_beside(parsed.filter(~F.col("valid")).select("file_name", "line_no", "line", V.VERSION_COL),
                  f"{table_dir}/_quarantine")
    valid = parsed.filter(F.col("valid"))
    file_keys = valid.select(V.VERSION_COL, KEY).distinct()
    inserted = (file_keys.groupBy(KEY).agg(F.min(V.VERSION_COL).alias(V.VERSION_COL))
                .join(V.keys_at(spark, table_dir, KEY), KEY, "left_anti")
                .groupBy(V.VERSION_COL).agg(F.count(F.lit(1)).alias("inserted")))
    keys = file_keys.groupBy(V.VERSION_COL).agg(F.count(F.lit(1)).alias("source_keys"))
    line_stats = parsed.groupBy(V.VERSION_COL).agg(F.count(F.lit(1)).alias("lines"),
                                                   F.count_if(~F.col("valid")).alias("rejected"))
    # One row per merged file: commit metadata, not table data.
    stats = (order.join(line_stats, V.VERSION_COL, "left").join(keys, V.VERSION_COL, "left")
             .join(inserted, V.VERSION_COL, "left").fillna(0).collect())
    total, out = commits[-1].row_count, []
    for r in sorted(stats, key=lambda r: r[V.VERSION_COL]):
        total += r.inserted
        out.append({"version_no": r[V.VERSION_COL], "source_file": r.file_name,
                    "row_count": total, "lines": r.lines, "rejected": r.rejected,
                    "source_keys": r.source_keys, "updated": r.source_keys - r.inserted,
                    "inserted": r.inserted})
    newest = F.max_by(F.struct(*CUSTOMER_ATTRIBUTES), F.col("line_no"))
    images = valid.groupBy(V.VERSION_COL, KEY).agg(newest.alias("_img")).select(
        *[F.col(f"_img.{c}").alias(c) for c in CUSTOMER_ATTRIBUTES], KEY, V.VERSION_COL)
    return V.commit_deltas(spark, table_dir, images, out)


def update_customer_lake(spark: SparkSession, lines: DataFrame, table_dir: str) -> list[int]:
    """Bring the customer table up to date with all landed files; returns the versions this run committed.

    Only files that no earlier run committed are applied: first the seed files of
    new folders as one write, then every other new file, one version each.  A run
    without new files commits nothing, and one that failed is simply run again.
    """
    loaded = load_seed_files(spark, lines, table_dir)
    return [loaded] * (loaded is not None) + merge_files(spark, lines, table_dir)


def _customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "customer_files")


def build_customer_lake(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                        merge: bool = True) -> str:
    """Load the seed files and, unless ``merge`` is False, merge the rest. Returns the table folder."""
    lines = _customer_lines(spark, data_dir)
    table_dir = table_dir or f"{new_run_dir(spark, 'lake')}/customer"
    if merge:
        update_customer_lake(spark, lines, table_dir)
    else:
        load_seed_files(spark, lines, table_dir)
    return table_dir


def lake_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table after loading every folder's seed file."""
    table_dir = build_customer_lake(spark, data_dir, merge=False)
    return V.read_version(spark, table_dir, KEY)


def lake_customer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table after merging every later file in landing order."""
    return V.read_version(spark, build_customer_lake(spark, data_dir), KEY)


def lake_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per committed write of the customer table, linked to its parent."""
    return V.list_versions(spark, build_customer_lake(spark, data_dir))


def lake_customer_version_read(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    """The customer table right after write ``version``."""
    return V.read_version(spark, build_customer_lake(spark, data_dir), KEY, version)


def lake_customer_as_of_read(spark: SparkSession, data_dir: str,
                             at: dt.datetime | None = None) -> DataFrame:
    """The customer table at time ``at`` (default: just after the second commit)."""
    table_dir = build_customer_lake(spark, data_dir)
    if at is None:
        commits = V._commit_rows(spark, table_dir)
        at = commits[min(1, len(commits) - 1)].committed_at
    return V.read_as_of(spark, table_dir, KEY, at)


def lake_version_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the merged table into a full version and read it back."""
    table_dir = build_customer_lake(spark, data_dir)
    V.compact(spark, table_dir, KEY)
    return V.read_version(spark, table_dir, KEY)


def lake_customer_file_withdraw(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """The merged customer table after taking one file back out (default: the first one merged)."""
    table_dir = build_customer_lake(spark, data_dir)
    if file_name is None:
        merged = V.read_commits(spark, table_dir).filter(F.col("kind") == "delta")
        file_name = merged.agg(F.min_by("source_file", "version_no")).first()[0]
    V.withdraw(spark, table_dir, KEY, file_name)
    return V.read_version(spark, table_dir, KEY)


def lake_merge_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merged file: lines read and rejected, keys updated and inserted."""
    table_dir = build_customer_lake(spark, data_dir)
    return (V.read_commits(spark, table_dir).filter(F.col("kind") == "delta")
            .select(F.col("source_file").alias("file_name"), "version_no", "lines", "rejected",
                    "source_keys", "updated", "inserted"))


def lake_customer_load_by_state(spark: SparkSession, data_dir: str,
                                state: str | None = None) -> DataFrame:
    """Seed customers written to a table partitioned by state; optionally one state read back.

    A filter on ``state`` prunes to that state's folder.
    """
    table_dir = build_customer_lake(spark, data_dir, merge=False)
    rows = V.read_version(spark, table_dir, KEY)
    path = f"{table_dir}_by_state"
    write_partitioned(rows, path, ["state"])
    values = {} if state is None else {"state": state}
    return read_partitioned(spark, path, CUSTOMER_SCHEMA, values).select(*CUSTOMER_COLUMNS)


def load_transactions(spark: SparkSession, lines: DataFrame, table_path: str) -> None:
    """Create the transactions table if missing and append every valid purchase line by name.

    Invalid lines go to ``<table>/_quarantine``.
    """
    create_plain_table(spark, table_path, TRANSACTIONS_SCHEMA)
    parsed = parse_purchase_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _quarantine(parsed, f"{table_path}/_quarantine")
        append_by_name(spark, parsed.filter(F.col("valid")), table_path)
    finally:
        parsed.unpersist()


def lake_transactions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake transactions table after loading every valid purchase line."""
    use_utc(spark)
    path = f"{new_run_dir(spark, 'lake')}/transactions"
    load_transactions(spark, read_table(spark, data_dir, "purchase_files"), path)
    return read_plain_table(spark, path)


REPORT_COLUMNS = ["cust_id", "first_name", "last_name", "transact_id", "item_desc", "amount"]


def join_on_key(customers: DataFrame, transactions: DataFrame, key: str = KEY) -> DataFrame:
    """Inner equi-join of customers and their transactions; null keys never match.

    A plain shuffle (or AQE-chosen broadcast) join on the key; AQE's skew
    handling splits a hot key's partition on either side.
    """
    c = customers.select(key, "first_name", "last_name")
    t = transactions.select(key, "transact_id", "item_desc", "amount")
    return c.join(t, key, "inner").select(*REPORT_COLUMNS)


def _transactions(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    path = f"{run_dir}/transactions"
    load_transactions(spark, read_table(spark, data_dir, "purchase_files"), path)
    return read_plain_table(spark, path)


def customer_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers joined to their purchases: the six-column report."""
    run = new_run_dir(spark, "lake")
    table_dir = build_customer_lake(spark, data_dir, f"{run}/customer")
    return join_on_key(V.read_version(spark, table_dir, KEY), _transactions(spark, data_dir, run))


def customer_purchases_fanout(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """The report's join as first written, with an unconstrained third customer relation.

    Every report row repeats once per customer row, then ``limit`` rows are
    kept.  Since any ``limit`` rows of that product are wanted, the product is
    never built: up to ``limit`` report rows are each repeated
    ``min(customers, limit)`` times and cut to ``limit``.
    """
    run = new_run_dir(spark, "lake")
    table_dir = build_customer_lake(spark, data_dir, f"{run}/customer")
    customers = V.read_version(spark, table_dir, KEY)
    report = join_on_key(customers, _transactions(spark, data_dir, run))
    copies = min(customers.count(), limit)
    return (report.limit(limit)
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.lit(copies))))
            .drop("_copy").limit(limit))


def purchases_with_customer_version(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """The purchase report pinned to customer table version ``version``."""
    run = new_run_dir(spark, "lake")
    table_dir = build_customer_lake(spark, data_dir, f"{run}/customer")
    customers = V.read_version(spark, table_dir, KEY, version)
    return join_on_key(customers, _transactions(spark, data_dir, run))


# Reference SQL (DuckDB) for the seed load: the validity rule, seed-file
# choice and column mapping stated in SQL; the tests compare the job with it.
LAKE_CUSTOMER_LOAD_SQL = """
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line, landed_at
               FROM customer_files),
files AS (SELECT file_name, min(landed_at) AS landed_at,
                 regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS folder FROM lines GROUP BY file_name),
seeds AS (SELECT arg_min(file_name, (landed_at, file_name)) AS file_name FROM files GROUP BY folder),
objs AS MATERIALIZED (SELECT l.line AS j FROM lines l JOIN seeds s USING (file_name)
         WHERE CASE WHEN json_valid(l.line) THEN json_type(l.line) = 'OBJECT' ELSE false END),
typed AS (SELECT j, try(json_type(j, '$.cust_id')) AS kt FROM objs)
SELECT try(json_extract_string(j, '$.first_name')) AS first_name,
       try(json_extract_string(j, '$.last_name')) AS last_name,
       try(json_extract_string(j, '$.street_address')) AS street_address,
       try(json_extract_string(j, '$.city')) AS city,
       try(json_extract_string(j, '$.state')) AS state,
       try(json_extract_string(j, '$.zip_code')) AS zip_code,
       try(json_extract_string(j, '$.home_phone')) AS home_phone,
       try(json_extract_string(j, '$.mobile')) AS mobile,
       try(json_extract_string(j, '$.email')) AS email,
       try(json_extract_string(j, '$.ssn')) AS ssn,
       try(json_extract_string(j, '$.job_title')) AS job_title,
       try(json_extract_string(j, '$.create_date')) AS create_date,
       TRY_CAST(try(json_extract(j, '$.cust_id')) AS BIGINT) AS cust_id
FROM typed
WHERE (kt = 'BIGINT' OR (kt = 'UBIGINT' AND TRY_CAST(try(json_extract(j, '$.cust_id')) AS BIGINT) IS NOT NULL))
  AND coalesce(try(json_type(j, '$.first_name')), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(try(json_type(j, '$.last_name')), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(try(json_type(j, '$.street_address')), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(try(json_type(j, '$.city')), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(try(json_type(j, '$.state')), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(try(json_type(j, '$.zip_code')), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(try(json_type(j, '$.home_phone')), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(try(json_type(j, '$.mobile')), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(try(json_type(j, '$.email')), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(try(json_type(j, '$.ssn')), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(try(json_type(j, '$.job_title')), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(try(json_type(j, '$.create_date')), 'NULL') IN ('VARCHAR', 'NULL')
"""


def _transactions_sql() -> str:
    from tributary.plans.purchases import VALID_PURCHASES_SQL

    return VALID_PURCHASES_SQL + """
done AS (SELECT 1)
SELECT transact_id, transaction_date, item_desc, barcode, category, amount, cust_id FROM valid
"""


LAKE_TRANSACTIONS_LOAD_SQL = _transactions_sql()


LAKE_CUSTOMER_LOAD_BY_STATE_SQL = LAKE_CUSTOMER_LOAD_SQL


def _version_one_report_sql() -> str:
    from tributary.plans.purchases import VALID_PURCHASES_SQL

    seed = LAKE_CUSTOMER_LOAD_SQL.strip()
    return VALID_PURCHASES_SQL + """
seed_rows AS (""" + seed.replace("WITH lines AS", "WITH clines AS").replace(
        "FROM lines", "FROM clines") + """)
SELECT c.cust_id, c.first_name, c.last_name, t.transact_id, t.item_desc, t.amount
FROM seed_rows c JOIN valid t ON t.cust_id = c.cust_id
"""


# The purchase report pinned to version 1, the seed load.
PURCHASES_WITH_CUSTOMER_VERSION_SQL = _version_one_report_sql()


# Reference SQL (DuckDB) for the merged customer table, stated in one pass: every key takes the
# newest image among the applied files (the last file in landing order, its highest valid line),
# each seed row of that key takes it, and keys with no seed row appear once.
CUSTOMER_LAKE_CTES = """
clines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line, landed_at FROM customer_files),
cfiles AS (SELECT file_name, min(landed_at) AS landed_at,
                  regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS folder FROM clines GROUP BY file_name),
cseeds AS (SELECT arg_min(file_name, (landed_at, file_name)) AS file_name FROM cfiles GROUP BY folder),
cpending AS (SELECT file_name, CAST(row_number() OVER (ORDER BY landed_at, file_name) AS INTEGER) + 1 AS version_no
             FROM cfiles WHERE file_name NOT IN (SELECT file_name FROM cseeds)),
cobjs AS MATERIALIZED (
  SELECT file_name, line_no,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j FROM clines),
cparsed AS (
  SELECT file_name, line_no,
         try(json_extract_string(j, '$.first_name')) AS first_name,
         try(json_extract_string(j, '$.last_name')) AS last_name,
         try(json_extract_string(j, '$.street_address')) AS street_address,
         try(json_extract_string(j, '$.city')) AS city,
         try(json_extract_string(j, '$.state')) AS state,
         try(json_extract_string(j, '$.zip_code')) AS zip_code,
         try(json_extract_string(j, '$.home_phone')) AS home_phone,
         try(json_extract_string(j, '$.mobile')) AS mobile,
         try(json_extract_string(j, '$.email')) AS email,
         try(json_extract_string(j, '$.ssn')) AS ssn,
         try(json_extract_string(j, '$.job_title')) AS job_title,
         try(json_extract_string(j, '$.create_date')) AS create_date,
         TRY_CAST(try(json_extract(j, '$.cust_id')) AS BIGINT) AS cust_id,
         j IS NOT NULL AND try(json_type(j, '$.cust_id')) IN ('BIGINT', 'UBIGINT')
        AND coalesce(try(json_type(j, '$.first_name')), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(try(json_type(j, '$.last_name')), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(try(json_type(j, '$.street_address')), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(try(json_type(j, '$.city')), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(try(json_type(j, '$.state')), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(try(json_type(j, '$.zip_code')), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(try(json_type(j, '$.home_phone')), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(try(json_type(j, '$.mobile')), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(try(json_type(j, '$.email')), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(try(json_type(j, '$.ssn')), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(try(json_type(j, '$.job_title')), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(try(json_type(j, '$.create_date')), 'NULL') IN ('VARCHAR', 'NULL')
        AND TRY_CAST(try(json_extract(j, '$.cust_id')) AS BIGINT) IS NOT NULL AS valid
  FROM cobjs),
seed_rows AS (SELECT p.* FROM cparsed p JOIN cseeds USING (file_name) WHERE p.valid),
images AS (SELECT p.*, f.version_no FROM cparsed p JOIN cpending f USING (file_name) WHERE p.valid)
"""


def _merged_sql(upto: str, without: str = "0") -> str:
    return "WITH " + CUSTOMER_LAKE_CTES + """
, latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cust_id
                                                         ORDER BY version_no DESC, line_no DESC) AS rn
                            FROM images WHERE version_no <= """ + upto + " AND version_no <> " + without + """) WHERE rn = 1),
merged AS (
  SELECT
       CASE WHEN i.cust_id IS NOT NULL THEN i.first_name ELSE s.first_name END AS first_name,
       CASE WHEN i.cust_id IS NOT NULL THEN i.last_name ELSE s.last_name END AS last_name,
       CASE WHEN i.cust_id IS NOT NULL THEN i.street_address ELSE s.street_address END AS street_address,
       CASE WHEN i.cust_id IS NOT NULL THEN i.city ELSE s.city END AS city,
       CASE WHEN i.cust_id IS NOT NULL THEN i.state ELSE s.state END AS state,
       CASE WHEN i.cust_id IS NOT NULL THEN i.zip_code ELSE s.zip_code END AS zip_code,
       CASE WHEN i.cust_id IS NOT NULL THEN i.home_phone ELSE s.home_phone END AS home_phone,
       CASE WHEN i.cust_id IS NOT NULL THEN i.mobile ELSE s.mobile END AS mobile,
       CASE WHEN i.cust_id IS NOT NULL THEN i.email ELSE s.email END AS email,
       CASE WHEN i.cust_id IS NOT NULL THEN i.ssn ELSE s.ssn END AS ssn,
       CASE WHEN i.cust_id IS NOT NULL THEN i.job_title ELSE s.job_title END AS job_title,
       CASE WHEN i.cust_id IS NOT NULL THEN i.create_date ELSE s.create_date END AS create_date,
       s.cust_id
  FROM seed_rows s LEFT JOIN latest i USING (cust_id)
  UNION ALL
  SELECT first_name, last_name, street_address, city, state, zip_code, home_phone, mobile, email, ssn, job_title, create_date, cust_id FROM latest WHERE cust_id NOT IN (SELECT cust_id FROM seed_rows))
"""


LAKE_CUSTOMER_MERGE_SQL = _merged_sql("2147483647") + """
SELECT * FROM merged
"""

# Version 2: the seed load followed by the first merged file.
LAKE_CUSTOMER_VERSION_TWO_SQL = _merged_sql("2") + """
SELECT * FROM merged
"""

# Every file but the first merged one.
LAKE_CUSTOMER_FILE_WITHDRAW_SQL = _merged_sql("2147483647", without="2") + """
SELECT * FROM merged
"""

LAKE_MERGE_FILE_STATS_SQL = "WITH " + CUSTOMER_LAKE_CTES + """
, first_seen AS (SELECT cust_id, min(v) AS v FROM (SELECT cust_id, 1 AS v FROM seed_rows
                                                   UNION ALL SELECT cust_id, version_no FROM images)
                 GROUP BY cust_id),
file_keys AS (SELECT DISTINCT file_name, version_no, cust_id FROM images),
key_stats AS (SELECT k.file_name, count(*) AS source_keys, count(*) FILTER (WHERE f.v < k.version_no) AS updated
              FROM file_keys k JOIN first_seen f USING (cust_id) GROUP BY k.file_name),
line_stats AS (SELECT file_name, count(DISTINCT line_no) AS lines, count(*) FILTER (WHERE NOT valid) AS rejected
               FROM cparsed GROUP BY file_name)
SELECT p.file_name, p.version_no, coalesce(l.lines, 0) AS lines, coalesce(l.rejected, 0) AS rejected,
       coalesce(k.source_keys, 0) AS source_keys, coalesce(k.updated, 0) AS updated,
       coalesce(k.source_keys, 0) - coalesce(k.updated, 0) AS inserted
FROM cpending p LEFT JOIN line_stats l USING (file_name) LEFT JOIN key_stats k USING (file_name)
"""


def _merged_report_sql() -> str:
    from tributary.plans.purchases import VALID_PURCHASES_SQL

    return VALID_PURCHASES_SQL + CUSTOMER_LAKE_CTES + """
, latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cust_id
                                                         ORDER BY version_no DESC, line_no DESC) AS rn
                            FROM images) WHERE rn = 1),
merged AS (
  SELECT s.cust_id, CASE WHEN i.cust_id IS NOT NULL THEN i.first_name ELSE s.first_name END AS first_name,
         CASE WHEN i.cust_id IS NOT NULL THEN i.last_name ELSE s.last_name END AS last_name
  FROM seed_rows s LEFT JOIN latest i USING (cust_id)
  UNION ALL
  SELECT cust_id, first_name, last_name FROM latest WHERE cust_id NOT IN (SELECT cust_id FROM seed_rows))
SELECT c.cust_id, c.first_name, c.last_name, t.transact_id, t.item_desc, t.amount
FROM merged c JOIN valid t ON t.cust_id = c.cust_id
"""


CUSTOMER_PURCHASES_SQL = _merged_report_sql()
