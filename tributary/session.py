"""Session settings and shared storage locations.

Jobs that write tables (lake loads, replicas, stream sinks and checkpoints)
need a folder every executor can reach.  They take it from the session's
``spark.checkpoint.dir``, which a cluster points at shared storage; each run
writes below a fresh sub-folder so runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "tributary",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Session for command-line runs and tests: UTC clock, AQE on, UI off."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock: epoch-millisecond and wall-clock columns are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session names none: a machine-local fallback would break on
    a cluster, where executors cannot see the driver's disk.
    """
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "tables, replicas and stream checkpoints are written below it")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/tributary/{job}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, its lineage cut.

    Used where a result is read more than once (a sample, then the data) or
    returned after being written: reliable storage survives a lost executor,
    unlike a cache, and holds no executor memory across jobs.  The folder is
    the session's ``spark.checkpoint.dir``.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(df.sparkSession)}/tributary/checkpoints")
    return df.checkpoint(eager=True)
