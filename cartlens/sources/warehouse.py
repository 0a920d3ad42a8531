"""Warehouse storage: time-partitioned tables, bucketed tables, versioned publishing.

* Time partitioning stores a table in one folder per year (and month), so a
  read filtered on those columns opens only the matching folders. Rows are
  first shuffled by the partition columns, so each folder gets few files.
* Bucketing stores a table hashed by key into a fixed number of sorted
  buckets, so joins and aggregations by that key on tables bucketed alike need
  no shuffle.
* Versioned publishing writes every table of a load into a new version folder
  and records the version in a commit log only after all of them are complete
  and checked. Readers resolve the latest committed version once, so they see
  either the old set of tables or the new one, never a mix.
* Tables that change batch by batch store only the changed rows of each batch,
  and the whole table from time to time. Readers take the newest row per key.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens.session import stored

PARTITION_GRAINS = {"year": ["year"], "month": ["year", "month"]}


def add_time_partitions(df: DataFrame, time_col: str, grain: str = "month") -> DataFrame:
    """Add ``year`` (and ``month``) of ``time_col`` in UTC; NULL times give NULL parts."""
    t = F.col(time_col)
    out = df.withColumn("year", F.year(t).cast("int"))
    if grain == "month":
        out = out.withColumn("month", F.month(t).cast("int"))
    return out


def write_time_partitioned(
    df: DataFrame, path: str, time_col: str, grain: str = "month", mode: str = "overwrite"
) -> None:
    """Store ``df`` under ``path`` in one folder per ``grain`` of ``time_col``.

    Overwrite replaces the whole earlier layout. A partition is written by as
    many tasks as its size asks for, so one long year is not one task.
    """
    parts = PARTITION_GRAINS[grain]
    staged = add_time_partitions(df, time_col, grain).hint("rebalance", *parts)
    staged.write.mode(mode).partitionBy(*parts).parquet(path)


def partition_filter(start, end, grain: str = "month") -> Column:
    """Predicate on the partition columns covering times in ``[start, end]``.

    Applied to a table written by :func:`write_time_partitioned`, it prunes
    every folder outside the range before any file is opened.
    """
    start_ts = F.lit(start).cast("timestamp")
    end_ts = F.lit(end).cast("timestamp")
    year = F.col("year")
    cond = year.between(F.year(start_ts), F.year(end_ts))
    if grain == "month":
        ym = year * 12 + F.col("month")
        cond = cond & ym.between(
            F.year(start_ts) * 12 + F.month(start_ts), F.year(end_ts) * 12 + F.month(end_ts)
        )
    return cond


def write_bucketed(
    df: DataFrame, table: str, key: str, buckets: int, path: str | None = None
) -> DataFrame:
    """Save ``df`` as table ``table``, hashed by ``key`` into sorted buckets."""
    # Dealt by the buckets' own hash, each bucket comes from one task and is one sorted file.
    dealt = df.repartition(buckets, key)
    writer = dealt.write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def write_grid(df: DataFrame, path: str, first: str, second: str, side: int = 8) -> None:
    """Store ``df`` so that filters on either of two columns read few files; replaces an earlier copy.

    The rows are cut into ``side`` ranges of ``first`` with equally many rows, and
    each of these into as many of ``second``. Every piece is a file, whose
    statistics let readers skip it: a narrow range of ``first`` lies in one or two
    rows of the grid, and one value of ``second`` in one piece of each row. A
    value with more rows than a piece is split over several files. Rows with NULLs
    come first. Both columns are numbers or times. The grid's own columns ``_row``
    and ``_piece`` are folder names.
    """
    rows, shares = stored(df), [i / side for i in range(1, side)]

    def number(column: str) -> Column:
        return F.unix_micros(column) if df.schema[column].dataType.typeName() == "timestamp" else F.col(column)

    def cut(column: str, bounds: Column) -> Column:
        return F.coalesce(F.size(F.filter(bounds, lambda b: b < number(column))), F.lit(0))

    def bounds(column: str) -> Column:
        return F.percentile_approx(number(column), F.array(*map(F.lit, shares)), 10_000).alias("_bounds")

    outer, count = rows.agg(bounds(first), F.count("*")).first()
    rows = rows.withColumn("_row", cut(first, F.array(*map(F.lit, outer or [])).cast("array<double>")))
    # One line of bounds for each row of the grid.
    placed = rows.join(F.broadcast(rows.groupBy("_row").agg(bounds(second))), "_row")
    dealt = (
        placed.withColumn("_piece", cut(second, F.col("_bounds"))).drop("_bounds")
        .repartition(side * side, "_row", "_piece").sortWithinPartitions("_row", "_piece", second, first)
    )
    most = 3 * count // (2 * side * side) + 1
    dealt.write.mode("overwrite").option("maxRecordsPerFile", most).partitionBy("_row", "_piece").parquet(path)


def new_version() -> str:
    """A version label that sorts in creation order."""
    seconds, rest = divmod(time.time_ns(), 1_000_000_000)
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime(seconds)) + f"{rest:09d}"


def version_path(root: str, version: str, table: str) -> str:
    return f"{root.rstrip('/')}/versions/{version}/{table}"


def commit_version(spark: SparkSession, root: str, version: str, counts: dict[str, int]) -> None:
    """Record ``version`` as complete, with the row count of each table."""
    rows = [(version, name, int(n)) for name, n in counts.items()]
    log = spark.createDataFrame(rows, "version STRING, table_name STRING, row_count BIGINT")
    log.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/commits")


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet.

    With a ``schema``, a folder in which a first write was stopped counts as an empty table.
    """
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def publish_state(rows: DataFrame, root: str, batches: int, partition_by: Sequence[str] = ()) -> None:
    """Store ``rows`` as the state of the changed table at ``root`` after its first ``batches`` batches."""
    spark = rows.sparkSession
    version = _state_version(batches)
    if latest_version(spark, root, version) == version:
        return  # a retried batch: this state is complete, and readers may be using it
    path = version_path(root, version, "rows")
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    commit_version(spark, root, version, {"rows": spark.read.parquet(path).count()})


def append_changes(
    rows: DataFrame, root: str, batch: int, keys: list[str], publish_every: int = 50, partition_by: Sequence[str] = ()
) -> None:
    """Add batch number ``batch`` (from 0) of changed rows to the table at ``root``.

    Each row replaces the earlier one of the same ``keys``, or deletes it where a
    BOOLEAN column ``removed`` is true. Only the changed rows are written, in a
    folder of their own, so a retried batch replaces itself and a stop at any
    point leaves the earlier rows whole. Every ``publish_every`` batches the whole
    table is stored anew, so that readers have few batches to apply.
    """
    if "removed" not in rows.columns:
        rows = rows.withColumn("removed", F.lit(False))
    dealt = rows.repartition(*partition_by) if partition_by else rows
    dealt.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{root.rstrip('/')}/changes/batch={batch}")
    if (batch + 1) % publish_every == 0:
        publish_state(read_current(rows.sparkSession, root, keys, batch + 1), root, batch + 1, partition_by)


def read_current(spark: SparkSession, root: str, keys: list[str], batches: int | None = None) -> DataFrame | None:
    """The rows of a table kept by :func:`append_changes`, after all or its first ``batches`` batches.

    None when nothing has been written yet.
    """
    version = latest_version(spark, root, None if batches is None else _state_version(batches))
    stored = None if version is None else spark.read.parquet(version_path(root, version, "rows"))
    changes = read_if_exists(spark, f"{root.rstrip('/')}/changes")
    if changes is None:
        return stored
    recent = changes.filter(F.col("batch") >= int(version or 0))
    if batches is not None:
        recent = recent.filter(F.col("batch") < batches)
    if stored is None:
        first, last = recent.agg(F.min("batch"), F.max("batch")).first()
        if first == last:  # a batch has each key once, so there is nothing to replace
            return recent.filter(~F.col("removed")).select(*keys, *[c for c in recent.columns if c not in (*keys, "batch", "removed")])
    else:
        recent = recent.unionByName(stored.withColumns({"removed": F.lit(False), "batch": F.lit(-1)}))
    values = [c for c in recent.columns if c not in (*keys, "batch", "removed")]
    newest = recent.groupBy(*keys).agg(F.max_by(F.struct("removed", *values), "batch").alias("newest"))
    return newest.filter(~F.col("newest.removed")).select(*keys, *[F.col("newest")[c].alias(c) for c in values])


def _state_version(batches: int) -> str:
    return f"{batches:012d}"


def latest_version(spark: SparkSession, root: str, upto: str | None = None) -> str | None:
    """The latest committed version under ``root`` (up to ``upto``), or None before the first commit."""
    log = read_if_exists(spark, f"{root.rstrip('/')}/commits")
    if log is None:
        return None
    if upto is not None:
        log = log.filter(F.col("version") <= upto)
    row = log.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def read_published(spark: SparkSession, root: str, table: str, version: str | None = None) -> DataFrame:
    """Read ``table`` from the latest committed version (or the one given)."""
    v = version or latest_version(spark, root)
    if v is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(version_path(root, v, table))


def read_version(spark: SparkSession, root: str, version: str | None = None) -> dict[str, DataFrame]:
    """All tables of the latest committed version (or the one given), so they belong together."""
    v = version or latest_version(spark, root)
    if v is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return {r["table_name"]: read_published(spark, root, r["table_name"], v) for r in published_counts(spark, root, v).collect()}


def published_counts(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Table names and row counts recorded for a committed version."""
    v = version or latest_version(spark, root)
    log = spark.read.parquet(f"{root.rstrip('/')}/commits")
    return log.filter(F.col("version") == v).select("table_name", "row_count")


def upsert(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """``target`` with rows matching ``changes`` on ``keys`` replaced and new keys added.

    Duplicate keys within ``changes`` are an error: which copy should win would
    be undefined. The result is a new DataFrame; write it to a new location (or
    a new version) rather than over the table it was read from.
    """
    repeated = changes.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError(f"changes repeat a key {keys}")
    kept = target.join(changes.select(*keys), keys, "left_anti")
    return kept.unionByName(changes.select(*target.columns))


# Declared warehouse tables and their columns.
TEXT_LENGTH = 50
_TEXT = f"VARCHAR({TEXT_LENGTH})"
WAREHOUSE_TABLES = {
    "product": f"id BIGINT, customer_id BIGINT, name {_TEXT}, sku {_TEXT}, create_time TIMESTAMP",
    "product_variation": (
        f"id BIGINT, product_id BIGINT, customer_id BIGINT, price INT, decimal_part INT, sku {_TEXT}, create_time TIMESTAMP"
    ),
    "customer": f"id BIGINT, name {_TEXT}, create_time TIMESTAMP",
    "cart": (
        "id BIGINT, product_variation_id BIGINT, customer_id BIGINT, quantity INT, "
        "create_time TIMESTAMP, delete_time TIMESTAMP"
    ),
}


def create_warehouse(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the database and its four typed tables if missing; existing data is left alone."""
    root = location.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}'")
    for name, columns in WAREHOUSE_TABLES.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet LOCATION '{root}/{name}'")
    return [f"{database}.{name}" for name in WAREHOUSE_TABLES]
