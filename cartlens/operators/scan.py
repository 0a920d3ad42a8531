"""Ordered work without a global window: running maxima and the next row of a key.

Rows are range-partitioned on their order, each partition is worked on by its
own window, and a prefix over one summary row per partition stitches them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import checkpoint_dir


def in_ranges(df: DataFrame, order_by: Sequence[str], partitions: int | None = None) -> DataFrame:
    """The rows range-partitioned and sorted on ``order_by`` (NULLs first), fixed by a checkpoint.

    Every row of a partition comes before every row of the next one. By default
    there are as many partitions as the session shuffles into, less those that
    adaptive execution merges.
    """
    checkpoint_dir(df.sparkSession)
    return ranged(df, order_by, partitions).checkpoint()


def ranged(df: DataFrame, order_by: Sequence[str], partitions: int | None = None) -> DataFrame:
    """The plan behind :func:`in_ranges`, for callers that store its rows themselves."""
    order = [F.col(c).asc_nulls_first() for c in order_by]
    dealt = df.repartitionByRange(*order) if partitions is None else df.repartitionByRange(partitions, *order)
    return dealt.sortWithinPartitions(*order)


def running_max_before(
    df: DataFrame, order_col: str, value_col: str, out: str, partitions: int | None = None
) -> DataFrame:
    """Add ``out``: the maximum of ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` is an integer without NULLs; rows sharing a value of it share
    a partition. Each partition takes the maximum of all earlier ones from a
    prefix over one row per partition, and the running maximum of its own
    earlier rows from a range frame.
    """
    ranged = in_ranges(df, [order_col], partitions).withColumn("_part", F.spark_partition_id())
    per_part = ranged.groupBy("_part").agg(F.max(value_col).alias("_part_max"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_part.select("_part", F.max("_part_max").over(earlier).alias("_before"))
    within = Window.partitionBy("_part").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    joined = ranged.withColumn("_within", F.max(value_col).over(within)).join(F.broadcast(prefix), "_part")
    return joined.withColumn(out, F.greatest("_before", "_within")).drop("_part", "_before", "_within")


def next_in_group(
    df: DataFrame, key: str, order: list[str], value: str, out: str, partitions: int | None = None
) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same ``key`` in ``order`` (NULLs first).

    The same result as ``lead(value)`` over a window per key, without putting a
    key that holds a large share of all rows into one task. Rows are range
    partitioned on (key, order), so the sampled bounds split a hot key across
    several partitions; the partitioning is fixed by a checkpoint. Each
    partition computes the lead of its own rows, and the last row of a key in
    a partition takes the first row of the next non-empty partition when that
    row continues the key (one row per partition, so the stitch is tiny).
    """
    tagged = in_ranges(df, [key, *order], partitions).withColumn("_pid", F.spark_partition_id())
    within = Window.partitionBy("_pid", key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = tagged.withColumn("_next", F.lead(value).over(within)).withColumn(
        "_last", F.lead(F.lit(1)).over(within).isNull()
    )
    firsts = tagged.groupBy("_pid").agg(
        F.min_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")), F.struct(*[key, *order])).alias("f")
    )
    # For every partition, the first row of the next non-empty one (one row per partition).
    following = firsts.select(
        "_pid",
        F.lead("f.k").over(Window.orderBy("_pid")).alias("_fk"),
        F.lead("f.v").over(Window.orderBy("_pid")).alias("_fv"),
    )
    joined = local.join(F.broadcast(following), "_pid", "left")
    stitched = F.when(F.col("_last") & F.col(key).eqNullSafe(F.col("_fk")), F.col("_fv")).otherwise(F.col("_next"))
    return joined.withColumn(out, stitched).drop("_pid", "_next", "_last", "_fk", "_fv")


def carry_last(df: DataFrame, key: str, order: list[str], values: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` with each NULL of ``values`` filled by the last value before it of the same ``key`` in ``order`` (NULLs first).

    Facts and the versions they look up, put into one table, are joined this way
    by one sort: every fact takes the version in force. A key that holds a large
    share of all rows is split over several partitions; a partition takes what
    was last seen ahead of it from a prefix over one row per partition.
    """
    tagged = in_ranges(df, [key, *order], partitions).withColumn("_pid", F.spark_partition_id())
    place = F.struct(key, *order)
    lasts = tagged.groupBy("_pid").agg(
        *[F.max_by(F.when(F.col(v).isNotNull(), F.struct(F.col(key).alias("k"), F.col(v).alias("v"))), F.when(F.col(v).isNotNull(), place)).alias(v) for v in values]
    )
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    ahead = lasts.select("_pid", *[F.last(v, ignorenulls=True).over(earlier).alias(f"_ahead_{v}") for v in values])
    within = (
        Window.partitionBy("_pid", key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = tagged.withColumns({v: F.last(v, ignorenulls=True).over(within) for v in values}).join(F.broadcast(ahead), "_pid")
    from_ahead = {v: F.when(F.col(f"_ahead_{v}.k").eqNullSafe(F.col(key)), F.col(f"_ahead_{v}.v")) for v in values}
    return joined.withColumns({v: F.coalesce(v, from_ahead[v]) for v in values}).select(df.columns)
