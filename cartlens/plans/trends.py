"""Turning points: months in which a product family's sales moved to a lastingly other level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.session import checkpoint_dir

LEAST_MONTHS, SHORTEST, PENALTY = 12, 3, 3.0


def best_division(series: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Where the stretches of the cheapest division of ``series`` begin, the first one left out.

    A stretch costs its squared distance from its own mean, and every cut costs
    ``penalty * ln(n)`` times the variance between neighbouring months that noise
    alone would give. The cheapest division up to each month extends the
    cheapest one up to some earlier month. Of equal ones the earliest cut wins,
    so a constant series has none.
    """
    n = len(series)
    x = series - series.mean()
    sums, squares = np.r_[0.0, np.cumsum(x)], np.r_[0.0, np.cumsum(x * x)]
    toll = penalty * np.log(n) * np.mean(np.diff(x) ** 2) / 2 if n > 1 else 0.0
    least, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    least[0] = -toll  # the first stretch needs no cut
    for end in range(shortest, n + 1):
        start = np.arange(0, end - shortest + 1)
        own = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        cost = least[start] + np.maximum(own, 0.0) + toll
        cut[end] = int(np.argmin(cost))
        least[end] = cost[cut[end]]
    found, end = [], n
    while cut[end]:
        end = int(cut[end])
        found.insert(0, end)
    return found


def _turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The new levels of each family, a row of its months with sales, by their place in its series."""
    for batch in batches:
        found = []
        for family, first, length, places, units in batch.itertuples(index=False):
            series = np.zeros(length)
            series[places] = units
            cuts = best_division(series)
            levels = [part.mean() for part in np.split(series, cuts)] if cuts else []
            found += [(family, first, *turn) for turn in zip(cuts, levels, levels[1:])]
        yield pd.DataFrame(found, columns=["family", "first", "place", "level_before", "level_after"])


def turning_points(sales: DataFrame) -> DataFrame:
    """``family, month, level_before, level_after``: the first month of each new level of a family's monthly units.

    A series runs from the family's first month with a sale to the latest month
    of any family, with 0 for months without; one shorter than a year is left out.
    A family is one row that lists its months with sales, however many sales it has.
    """
    checkpoint_dir(sales.sparkSession)
    month = F.trunc("sold_on", "month").alias("month")
    monthly = sales.filter(F.col("family").isNotNull()).groupBy("family", month).agg(F.sum("quantity").alias("units")).checkpoint()
    latest = F.lit(monthly.agg(F.max("month")).first()[0]).cast("date")
    families = monthly.groupBy("family").agg(F.min("month").alias("first"), F.collect_list(F.struct("month", "units")).alias("sold"))
    series = families.select(
        "family",
        "first",
        (F.months_between(latest, "first") + 1).cast("int").alias("length"),
        F.transform("sold", lambda s: F.months_between(s["month"], F.col("first")).cast("int")).alias("places"),
        F.col("sold.units").alias("units"),
    ).filter(F.col("length") >= LEAST_MONTHS)
    # The rows are few bytes but much work each, so they are dealt to all tasks.
    tasks = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns = series.repartition(tasks, "family").mapInPandas(_turns, "family STRING, first DATE, place INT, level_before DOUBLE, level_after DOUBLE")
    return turns.select("family", F.add_months("first", F.col("place")).alias("month"), "level_before", "level_after")
