"""Structured Streaming jobs over the cart-line, customer-change and rating feeds.

Each feed is read as a stream of Parquet files from a landing folder. A
micro-batch takes all files that have arrived, unless told otherwise: it runs as
a batch job that spills to disk, so a backlog costs what its rows cost, once.
Every query keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off without losing or repeating input.

Repeated deliveries are dropped by comparing a micro-batch with the stored rows
of earlier ones, all columns together; a copy arriving any number of batches later
is still recognised. A micro-batch much smaller than these rows is sent to them,
so that they are read but not shuffled.

* Ingestion appends the rows that the table does not hold yet, so a replayed batch
  adds only what is missing.
* Running totals and sessions take in the new rows batch by batch. Each micro-batch
  writes only the groups it changed, to a folder of its own, so a replayed batch
  replaces itself.

Late rows are never dropped: a line 90 days behind still counts in its own hour.

The totals are plain functions of rows. Given a stream, they drop repeats with
streaming ``dropDuplicates``, and :func:`run_update` keeps them in the state store:
less to read for a steady trickle of rows, more work for each of them. The customer
table is kept that way, in RocksDB when the session has not chosen a provider.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions import columns as C
from cartlens.functions import sql_exprs as Q
from cartlens.session import checkpoint_dir
from cartlens.sources import warehouse as W
from cartlens.sources.feeds import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
SESSION_GAP_MINUTES = 30
SESSION_KEYS = ["customer_id", "session_start"]


def prefer_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    current = spark.conf.get(PROVIDER_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(PROVIDER_CONF, ROCKSDB)


def feed_source(base: str, feed: str) -> str:
    """Stream source of ``feed`` under a folder of feeds, whether it is one file or a folder.

    The braces make it a glob, which the file stream source resolves to the
    file or to the files inside the folder.
    """
    return f"{base.rstrip('/')}/{{{feed}.parquet}}"


def read_feed_stream(spark: SparkSession, source: str, feed: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``feed`` arriving at ``source`` (a folder or a glob).

    A micro-batch takes ``files_per_batch`` files or, by default, all that have arrived.
    """
    reader = spark.readStream.schema(SCHEMAS[feed])
    return (reader if files_per_batch is None else reader.option("maxFilesPerTrigger", files_per_batch)).parquet(source)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_update(result: DataFrame, path: str, checkpoint: str, keys: list[str]) -> None:
    """Run a stateful aggregation in update mode, adding changed groups to the table at ``path``.

    Each micro-batch carries only the groups it changed, with their current
    totals, and only these are written. :func:`cartlens.sources.warehouse.read_current`
    reads the table.
    """
    prefer_rocksdb(result.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        W.append_changes(batch, path, batch_id, keys)

    run_until_caught_up(result.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def unseen(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct ``rows`` that ``stored`` does not hold, NULL equal to NULL."""
    # The few copies are looked up first: for that, small ``rows`` are broadcast and ``stored`` stays in place.
    return rows.subtract(stored.intersect(rows))


def new_rows(spark: SparkSession, batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Store the distinct rows of a micro-batch under ``path`` and return those that no earlier one brought."""
    batch.distinct().write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    stored = spark.read.parquet(path)
    mine = stored.filter(F.col("batch") == batch_id).select(*batch.columns)
    if batch_id == 0:
        return mine
    return unseen(mine, stored.filter(F.col("batch") < batch_id).select(*batch.columns))


def run_on_new_rows(rows: DataFrame, path: str, checkpoint: str, apply: Callable[[DataFrame, int], None]) -> None:
    """Call ``apply`` with the new distinct rows of each micro-batch and its number; what has been seen is kept at ``path``."""
    spark = rows.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        apply(new_rows(spark, batch, path, batch_id), batch_id)

    run_until_caught_up(rows.writeStream.foreachBatch(write), checkpoint)


def ingest_distinct(lines: DataFrame, path: str, checkpoint: str) -> None:
    """Append each distinct row of the stream to the Parquet table at ``path`` once."""
    spark = lines.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, stored = batch.distinct(), W.read_if_exists(spark, path, batch.schema)
        if stored is not None:
            rows.write.mode("overwrite").parquet(f"{checkpoint}/arrived")
            rows = unseen(spark.read.parquet(f"{checkpoint}/arrived"), stored)
        rows.write.mode("append").parquet(path)

    run_until_caught_up(lines.writeStream.foreachBatch(write), checkpoint)


def keep_totals(rows: DataFrame, totals: Callable[[DataFrame], DataFrame], path: str, checkpoint: str, keys: list[str]) -> None:
    """Keep the ``totals`` of the stream's distinct rows current in the table at ``path``.

    ``totals`` gives one row per ``keys``, all other columns being counts or sums.
    :func:`cartlens.sources.warehouse.read_current` reads the table.
    """

    def add(new: DataFrame, batch_id: int) -> None:
        changed = totals(new)
        stored = W.read_current(rows.sparkSession, path, keys, batch_id) if batch_id else None
        if stored is not None:
            sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in changed.schema if f.name not in keys]
            both = changed.withColumn("_new", F.lit(True)).unionByName(stored.withColumn("_new", F.lit(False)))
            changed = both.groupBy(*keys).agg(*sums, F.bool_or("_new").alias("_new")).filter("_new").drop("_new")
        W.append_changes(changed, path, batch_id, keys)

    run_on_new_rows(rows, f"{path}/seen", checkpoint, add)


def _distinct(rows: DataFrame) -> DataFrame:
    """Rows of a stream without repeats; the new rows of a micro-batch have none."""
    return rows.dropDuplicates() if rows.isStreaming else rows


def hourly_sales(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Per UTC hour: sales, units and revenue of the live lines among the distinct ``lines``.

    Products and customers are static lookups.
    """
    prods = products.select(
        F.col("id").alias("product_id"), C.parse_price("price").alias("price")
    ).filter(F.col("price") > 0)
    known = customers.select(F.col("id").alias("customer_id"))
    sales = (
        _distinct(lines)
        .filter(F.col("delete_at").isNull() & (F.col("quantity") > 0))
        .withColumn("sold_at", C.parse_time("created_at"))
        .filter(F.col("sold_at").isNotNull())
        .join(known, "customer_id", "left_semi")
        .join(prods, "product_id")
    )
    revenue = (F.col("quantity").cast("decimal(10,0)") * F.col("price")).cast("decimal(38,2)")
    return (
        sales.groupBy(F.window("sold_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum(revenue).cast("decimal(38,2)").alias("revenue"),
        )
        .select(F.col("w.start").alias("window_start"), "sales", "units", "revenue")
    )


def line_sessions(lines: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per customer: runs of lines (``customer_id``, ``t``, ``quantity``) whose gaps are at most ``gap_minutes``."""
    return (
        lines.groupBy("customer_id", F.session_window("t", f"{gap_minutes} minutes"))
        .agg(
            F.min("t").alias("session_start"),
            F.max("t").alias("session_end"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
        )
        .select("customer_id", "session_start", "session_end", "lines", "units")
    )


def merge_sessions(stored: DataFrame, new: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """What ``new`` sessions change in the ``stored`` ones: the sessions they start, extend or bridge.

    A stored session that is now part of one with an earlier start comes back as ``removed``.
    """
    touched = stored.join(new.select("customer_id").distinct(), "customer_id", "left_semi")
    spans = touched.withColumn("stored_start", F.col("session_start")).unionByName(
        new.withColumn("stored_start", F.lit(None).cast("timestamp"))
    )
    # A session reaches as far as it lasts, and one gap more.
    lasts = (F.unix_seconds("session_end") - F.unix_seconds("session_start")).cast("decimal(18,6)")
    reach = F.make_interval(mins=F.lit(gap_minutes), secs=lasts)
    merged = (
        spans.groupBy("customer_id", F.session_window("session_start", reach))
        .agg(
            F.min("session_start").alias("start"),
            F.max("session_end").alias("session_end"),
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            F.collect_list("stored_start").alias("parts"),
            F.bool_or(F.col("stored_start").isNull()).alias("changed"),
        )
        .filter("changed")
    )
    starts = F.explode(F.array_union(F.array("start"), "parts")).alias("session_start")
    return merged.select("customer_id", starts, "session_end", "lines", "units", "start").select(
        "customer_id", "session_start", "session_end", "lines", "units",
        (F.col("session_start") != F.col("start")).alias("removed"),
    )


def keep_sessions(lines: DataFrame, path: str, checkpoint: str) -> None:
    """Keep the shopping sessions of every customer current from the stream of cart lines.

    Each micro-batch merges its new lines into the stored sessions of their
    customers, so a late line joins, or bridges, the sessions its time places it in.
    """
    spark = lines.sparkSession
    checkpoint_dir(spark)

    def merge(new: DataFrame, batch_id: int) -> None:
        timed = new.select("customer_id", "quantity", C.parse_time("created_at").alias("t"))
        changed = line_sessions(timed.filter(F.col("customer_id").isNotNull() & F.col("t").isNotNull()))
        stored = W.read_current(spark, path, SESSION_KEYS, batch_id) if batch_id else None
        if stored is not None:
            # Computed once: the merge reads the new sessions twice.
            changed = merge_sessions(stored, changed.checkpoint())
        W.append_changes(changed, path, batch_id, SESSION_KEYS)

    run_on_new_rows(lines, f"{path}/seen", checkpoint, merge)


def open_cart_contents(lines: DataFrame) -> DataFrame:
    """Per customer: open lines (live, positive quantity) and their units."""
    open_lines = _distinct(lines).filter(
        F.col("customer_id").isNotNull() & F.col("delete_at").isNull() & (F.col("quantity") > 0)
    )
    return open_lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("open_lines"), F.sum("quantity").cast("bigint").alias("open_units")
    )


def latest_customer_changes(changes: DataFrame) -> DataFrame:
    """Per customer id, the winning change seen so far (latest time, then change id)."""
    op = F.lower(F.trim("op"))
    valid = changes.withColumn("op", op).filter(F.col("op").isin("upsert", "delete"))
    order = F.struct("changed_at", "change_id")
    return valid.groupBy("id").agg(
        F.max_by(F.struct("op", "name", "created_at"), order).alias("c"),
        F.max(order).alias("at"),
    )


def apply_customer_changes(customers: DataFrame, changes: DataFrame, path: str, checkpoint: str) -> None:
    """Continuously merge the change stream into the customer table at ``path``.

    The table starts as the loaded customers. The state holds the winning
    change per id; each micro-batch writes the ids it changed, so arrival
    order and replays do not matter.
    """
    spark = changes.sparkSession
    prefer_rocksdb(spark)
    if W.latest_version(spark, path) is None:
        W.publish_state(customers.select("id", "name", "created_at"), path, 0)
    latest = latest_customer_changes(changes).select(
        "id", "c.name", "c.created_at", (F.col("c.op") == "delete").alias("removed")
    )
    run_update(latest, path, checkpoint, ["id"])


ORDERED_COLUMNS = ["order_id", "cart_id", "product_id", "customer_id", "quantity", "ordered_at"]


def match_ordered_lines(lines: DataFrame, orders: DataFrame, path: str, checkpoint: str) -> None:
    """Match cart lines with their orders while both streams arrive, in either order; see :func:`read_ordered_lines`.

    Versions of a line that differ in product, customer or quantity each match
    once. Both sides are stored for as long as it takes, since an order may follow
    its lines by months: new orders meet all lines so far, and new lines the
    earlier orders.
    """
    spark = lines.sparkSession
    versions = lines.select(F.col("id").alias("cart_id"), "product_id", "customer_id", "quantity")
    # One stream of both, so that they share their progress; only orders have an order_id.
    both = versions.unionByName(
        orders.filter(F.col("order_id").isNotNull()).select("cart_id", "order_id", "ordered_at"), allowMissingColumns=True
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        new = new_rows(spark, batch.filter(F.col("order_id").isNull()).select(*versions.columns), f"{path}/lines", batch_id)
        arrived = batch.filter(F.col("order_id").isNotNull()).select("cart_id", "order_id", "ordered_at")
        arrived.write.mode("overwrite").parquet(f"{path}/orders/batch={batch_id}")
        stored = spark.read.parquet(f"{path}/orders")
        ordered = stored.filter(F.col("batch") == batch_id).drop("batch")
        if batch_id == 0:
            matches = new.join(ordered, "cart_id")
        else:
            known = spark.read.parquet(f"{path}/lines").filter(F.col("batch") <= batch_id).drop("batch")
            wanted = known.join(ordered, "cart_id", "left_semi").distinct()
            earlier = stored.filter(F.col("batch") < batch_id).drop("batch")
            matches = wanted.join(ordered, "cart_id").unionByName(new.join(earlier, "cart_id"))
        matches.select(*ORDERED_COLUMNS).write.mode("overwrite").parquet(f"{path}/matches/batch={batch_id}")

    run_until_caught_up(both.writeStream.foreachBatch(write), checkpoint)


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The matches that :func:`match_ordered_lines` has delivered so far."""
    return spark.read.parquet(f"{path}/matches").select(*ORDERED_COLUMNS)


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Running rating counts per movie and decade of rating, repeats counted once."""
    events = _distinct(ratings.filter(F.col("rating").isNotNull()))
    decade = (F.floor(F.year("rated_at") / 10) * 10).cast("int")
    return events.groupBy("movie_id", decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("ratings")
    )


# Equivalent statements in DuckDB SQL over the whole feeds: what each stream holds
# once everything has arrived.

STREAM_CART_INGEST_SQL = "SELECT DISTINCT * FROM carts"

STREAM_HOURLY_SALES_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM carts),
s AS (SELECT l.quantity, {Q.price('p.price')} AS price, {Q.ts('l.created_at')} AS sold_at
      FROM l JOIN products p ON p.id = l.product_id
      WHERE l.delete_at IS NULL AND l.quantity > 0 AND {Q.ts('l.created_at')} IS NOT NULL
        AND l.customer_id IN (SELECT id FROM customers) AND {Q.price('p.price')} > 0)
SELECT date_trunc('hour', sold_at) AS window_start, count(*) AS sales, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * price) AS DECIMAL(38,2)) AS revenue
FROM s GROUP BY 1
"""

STREAM_CART_SESSIONS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM carts),
t AS (SELECT customer_id, quantity, {Q.ts('created_at')} AS t FROM l
      WHERE customer_id IS NOT NULL AND {Q.ts('created_at')} IS NOT NULL),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY customer_id ORDER BY t) <= INTERVAL 30 MINUTE
                     THEN 0 ELSE 1 END AS starts FROM t),
n AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT customer_id, min(t) AS session_start, max(t) AS session_end, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units
FROM n GROUP BY customer_id, session
"""

STREAM_OPEN_CART_CONTENTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM carts)
SELECT customer_id, count(*) AS open_lines, CAST(sum(quantity) AS BIGINT) AS open_units
FROM l WHERE customer_id IS NOT NULL AND delete_at IS NULL AND quantity > 0 GROUP BY 1
"""

STREAM_MOVIE_RATING_COUNTS_SQL = """
SELECT movie_id, CAST(floor(year(rated_at) / 10) * 10 AS INTEGER) AS decade, count(*) AS ratings
FROM (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL) GROUP BY 1, 2
"""

STREAM_ORDERED_LINES_SQL = """
SELECT o.order_id, o.cart_id, l.product_id, l.customer_id, l.quantity, o.ordered_at
FROM order_lines o JOIN (SELECT DISTINCT id, product_id, customer_id, quantity FROM carts) l ON l.id = o.cart_id
WHERE o.order_id IS NOT NULL
"""
