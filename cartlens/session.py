"""Session settings every job relies on.

Times in the feeds carry no zone and are read as UTC, so each job pins the
session zone. Iterative jobs cut their lineage with reliable checkpoints in the
folder the cluster names in ``spark.checkpoint.dir``; jobs that write tables
put them under ``spark.cartlens.output.dir`` or, failing that, the SQL
warehouse.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.cartlens.output.dir"
HASH_JOIN_CONF = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


def use_utc(spark: SparkSession) -> SparkSession:
    """Read and render zone-less times as UTC, whatever the machine's zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def prefer_hash_joins(spark: SparkSession) -> SparkSession:
    """Join a table whose shuffled parts are small by hashing these, unless the session chose a limit itself.

    Sorting for a merge join holds a part of the other, large side in memory: all
    lines of a product that sells a tenth of everything. Hashed, they stream by.
    """
    if spark.conf.get(HASH_JOIN_CONF, "0b") in ("0", "0b"):
        spark.conf.set(HASH_JOIN_CONF, "64m")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    It is the one the cluster names in ``spark.checkpoint.dir``. Only when that
    is unset does the job choose one itself: a folder under its output root.
    On a cluster that root must lie in shared storage too.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or output_root(spark) + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def stored(df: DataFrame, name: str = "rows") -> DataFrame:
    """``df`` computed once and kept as Parquet files in a new folder of the checkpoint folder.

    For large results that several steps read: files of columns take a fraction of
    the space of a checkpoint's whole rows, the last stage runs once instead of
    twice, and each step reads only the columns it uses. Order and partitions of
    the rows are not kept.
    """
    path = new_run_folder(checkpoint_dir(df.sparkSession), name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Root folder under which jobs write their tables."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/cartlens"


def new_run_folder(root: str, name: str) -> str:
    """A fresh folder name for one run of a job under ``root``."""
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def job_folder(root: str, name: str, source: str) -> str:
    """The folder in which job ``name`` keeps its table and progress for the feeds at ``source``.

    It is the same for every run, so a job started again continues where it stopped.
    """
    return f"{root.rstrip('/')}/{name}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"
