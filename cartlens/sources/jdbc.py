"""Database sinks and sources over JDBC.

Connection details come from the environment (``DB_HOST``, ``DB_PORT``,
``DB_NAME``, ``DB_USER``, ``DB_PASSWORD``) or an explicit :class:`Connection`.
Writes run from the executors in parallel batches; ``max_connections`` bounds
how many partitions write at once, so a large table cannot flood the database.
Reads split a query into slices of an integer key between its bounds.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Connection:
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    extra: dict[str, str] = field(default_factory=dict)

    def properties(self) -> dict[str, str]:
        props = dict(self.extra)
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver is not None:
            props["driver"] = self.driver
        return props


def connection_from_env(prefix: str = "DB_", scheme: str = "postgresql") -> Connection | None:
    """A connection from ``DB_HOST`` and friends, or None when no host is set."""
    host = os.environ.get(prefix + "HOST")
    if not host:
        return None
    port = os.environ.get(prefix + "PORT", "5432")
    name = os.environ.get(prefix + "NAME", "")
    return Connection(
        url=f"jdbc:{scheme}://{host}:{port}/{name}",
        user=os.environ.get(prefix + "USER"),
        password=os.environ.get(prefix + "PASSWORD"),
    )


def write_table(
    df: DataFrame,
    conn: Connection,
    table: str,
    mode: str = "overwrite",
    keep_definition: bool = False,
    batch_size: int = 10000,
    max_connections: int = 8,
) -> None:
    """Write ``df`` to ``table``.

    ``mode='overwrite'`` replaces the rows; with ``keep_definition`` the table
    is truncated instead of dropped, so its declared column types survive.
    ``mode='append'`` adds rows and touches nothing already there.
    """
    out = df.coalesce(max_connections) if df.rdd.getNumPartitions() > max_connections else df
    writer = (
        out.write.format("jdbc")
        .mode(mode)
        .option("url", conn.url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(max_connections))
        .option("truncate", "true" if keep_definition else "false")
    )
    for k, v in conn.properties().items():
        writer = writer.option(k, v)
    writer.save()


def append_table(df: DataFrame, conn: Connection, table: str, **kwargs) -> None:
    """Bulk-append ``df`` to an existing table."""
    write_table(df, conn, table, mode="append", **kwargs)


def read_query(
    spark: SparkSession,
    conn: Connection,
    query: str,
    split_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    slices: int = 8,
) -> DataFrame:
    """The result of ``query`` as a DataFrame, read in ``slices`` of ``split_column``.

    Spark's slices cover every value, the first and last open-ended, so no row
    is lost or read twice at slice edges. Without bounds the query is read in one slice.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", conn.url)
        .option("dbtable", f"({query}) q")
    )
    for k, v in conn.properties().items():
        reader = reader.option(k, v)
    if split_column is not None and lower is not None and upper is not None:
        reader = (
            reader.option("partitionColumn", split_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(slices))
        )
    return reader.load()
