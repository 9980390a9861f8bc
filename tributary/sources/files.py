"""Landed JSON-lines files.

Landed files are kept as rows of (file_name, line_no, line, landed_at): one
row per physical line, so bad lines survive to be quarantined with their
position.  Plain JSON-lines folders can be turned into the same shape with
:func:`lines_from_text_files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

LINE_ID = ["file_name", "line_no"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); lines landed twice are identical copies.

    The rows carry the whole line, so the duplicates are dropped on the small
    line id rather than by hashing every line.
    """
    return lines.dropDuplicates(LINE_ID)


def folder_of(file_col: str = "file_name"):
    """The folder of a landed file: its name up to the last '/'."""
    return F.regexp_extract(F.col(file_col), r"^(.*)/[^/]*$", 1)


def file_list(lines: DataFrame) -> DataFrame:
    """Distinct landed files with their folder and landing time.

    ``landed_at`` is one value per file; min() makes that explicit and lets
    the aggregation run partially before the shuffle.
    """
    return (lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
            .withColumn("folder", folder_of()))


def seed_files(files: DataFrame) -> DataFrame:
    """The first file of each folder: earliest landed_at, ties to the smallest name."""
    first = F.min_by("file_name", F.struct("landed_at", "file_name"))
    return files.groupBy("folder").agg(first.alias("file_name")).select("file_name")


def lines_from_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw JSON-lines files into (file_name, line_no, line, landed_at).

    Line numbers must follow the file, not the order in which Spark packs
    file splits into tasks.  Lines are numbered within each split (ordered by
    their position in the task), then shifted by the line count of the
    file's earlier splits, taken from a per-split summary of one row per
    split.  No task ever holds more than one split, however large the file.
    The file modification time stands in for the landing time.
    """
    raw = (spark.read.format("text").load(path)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.col("_metadata.file_modification_time").alias("landed_at"),
                   F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("line")))
    local = raw.withColumn("_i", F.row_number().over(Window.partitionBy("file_name", "block").orderBy("_pos")))
    blocks = raw.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return (local.join(offsets, ["file_name", "block"])
            .select("file_name", (F.col("_base") + F.col("_i")).cast("bigint").alias("line_no"),
                    "line", "landed_at"))
