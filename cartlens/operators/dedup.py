"""Collapsing repeated deliveries of keyed rows.

A feed may deliver the same row several times, and sometimes the same key with
different contents. Both checks need one pass: group by the key and keep the
smallest and the largest row (as a struct). The key's rows are all equal
exactly when the two agree, NULL fields counting as equal. ``min`` and ``max``
combine map-side, so a key holding a third of all rows is folded before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_row_bounds(df: DataFrame, key: str) -> DataFrame:
    """Per key: row count, and the smallest and largest full row."""
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    )


def consistent_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per key whose rows are all equal, columns as delivered.

    Keys delivered with differing rows are left out; see :func:`conflicting_rows`.
    """
    cols = df.columns
    bounds = key_row_bounds(df, key)
    return bounds.filter(F.col("_lo") == F.col("_hi")).select(
        [F.col("_lo")[c].alias(c) for c in cols]
    )


def conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys delivered with at least two different rows."""
    return key_row_bounds(df, key).filter(F.col("_lo") != F.col("_hi")).select(key)


def conflicting_rows(df: DataFrame, key: str) -> DataFrame:
    """Every delivered row of a key that came with differing contents."""
    return df.join(conflicting_keys(df, key), on=key, how="left_semi")


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Keys that are NULL or occur in more than one row.

    ``row_count`` counts the rows, ``distinct_rows`` the different rows among
    them with NULL equal to NULL.
    """
    cols = df.columns
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct_rows.groupBy(key)
        .agg(
            F.sum("_n").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        )
        .filter(F.col(key).isNull() | (F.col("row_count") > 1))
        .select(F.col(key).alias(key), "row_count", "distinct_rows")
    )
