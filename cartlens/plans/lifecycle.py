"""Data and customer lifecycle: retention, end-of-life products, lapsed customers.

``as_of`` is always a parameter. When it is not given it defaults to the latest
time in the data, computed as a scalar subquery inside the same plan, never the
wall clock, so reruns on the same data agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions import columns as C
from cartlens.functions import sql_exprs as Q
from cartlens.operators.scan import running_max_before
from cartlens.plans.sales import with_sales


def _as_of(df: DataFrame, col: Column, as_of) -> Column:
    if as_of is not None:
        return F.lit(as_of).cast("timestamp")
    return df.select(F.max(col)).scalar()


def _minus_days(ts: Column, days: int) -> Column:
    return ts - F.make_dt_interval(F.lit(days))


def retention_split(carts: DataFrame, as_of=None, days: int = 730) -> tuple[DataFrame, DataFrame]:
    """Split cart rows into (kept, expired) by creation time.

    Kept rows were created at or after ``as_of - days``, or have no parseable
    time; the rest expire. Together they are exactly the input, repeats included.
    """
    created = C.parse_time("created_at")
    cutoff = _minus_days(_as_of(carts, created, as_of), days)
    keep = created.isNull() | (created >= cutoff)
    return carts.filter(keep), carts.filter(~keep)


def end_of_life_products(products: DataFrame, sales: DataFrame, as_of=None, days: int = 180) -> DataFrame:
    """Products with no sale at or after ``as_of - days``, with their last sale if any."""
    cutoff = _minus_days(_as_of(sales, F.col("sold_at"), as_of), days)
    last = sales.groupBy("product_id").agg(F.max("sold_at").alias("last_sale"))
    return (
        products.select(F.col("id").alias("product_id"))
        .join(last, "product_id", "left")
        .filter(F.col("last_sale").isNull() | (F.col("last_sale") < cutoff))
    )


def discontinued_customers(customers: DataFrame, sales: DataFrame, as_of=None, days: int = 365) -> DataFrame:
    """Customers with no sale at or after ``as_of - days``, with last sale and lifetime revenue."""
    cutoff = _minus_days(_as_of(sales, F.col("sold_at"), as_of), days)
    per_customer = sales.groupBy("customer_id").agg(
        F.max("sold_at").alias("last_sale"), F.sum("revenue").alias("lifetime_revenue")
    )
    return (
        customers.select(F.col("id").alias("customer_id"))
        .join(per_customer, "customer_id", "left")
        .filter(F.col("last_sale").isNull() | (F.col("last_sale") < cutoff))
        .select(
            "customer_id",
            "last_sale",
            F.coalesce("lifetime_revenue", F.lit(0)).cast("decimal(38,2)").alias("lifetime_revenue"),
        )
    )


def late_lines(carts: DataFrame, max_late_seconds: int = 86400) -> DataFrame:
    """Lines created more than a day before the newest line delivered ahead of them.

    Ids rise in delivery order, so "ahead" is the running maximum of creation
    times over smaller ids, found without a global window. Lines without an id
    have no place in that order and are left out.
    """
    lines = (
        carts.select("id", C.parse_time("created_at").alias("created_at"))
        .dropna()
        .distinct()
    )
    ahead = running_max_before(lines, "id", "created_at", "ahead")
    lateness = F.col("ahead").cast("long") - F.col("created_at").cast("long")
    return (
        ahead.withColumn("lateness_seconds", lateness)
        .filter(F.col("lateness_seconds") > max_late_seconds)
        .select("id", "created_at", F.col("lateness_seconds").cast("bigint"))
    )


# Equivalent statements in DuckDB SQL over the tables, for the queries above.

CART_RETENTION_SPLIT_SQL = f"""
WITH t AS (SELECT *, {Q.ts('created_at')} AS t FROM carts)
SELECT id, product_id, customer_id, quantity, created_at, delete_at FROM t
WHERE t IS NULL OR t >= (SELECT max(t) FROM t) - INTERVAL 730 DAY
"""

END_OF_LIFE_PRODUCTS_SQL = f"""
WITH {Q.LINES_CTE},
s AS (SELECT l.product_id, {Q.ts('l.created_at')} AS sold_at FROM lines l
      WHERE l.delete_at IS NULL AND l.quantity > 0 AND {Q.ts('l.created_at')} IS NOT NULL
        AND l.customer_id IN (SELECT id FROM customers) AND l.product_id IN (SELECT id FROM products)),
last AS (SELECT product_id, max(sold_at) AS last_sale FROM s GROUP BY 1)
SELECT p.id AS product_id, last.last_sale FROM products p LEFT JOIN last ON last.product_id = p.id
WHERE last.last_sale IS NULL OR last.last_sale < (SELECT max(sold_at) FROM s) - INTERVAL 180 DAY
"""

DISCONTINUED_CUSTOMERS_SQL = with_sales("""
, per AS (SELECT customer_id, max(sold_at) AS last_sale, sum(revenue) AS rev FROM sales GROUP BY 1)
SELECT c.id AS customer_id, per.last_sale, CAST(coalesce(per.rev, 0) AS DECIMAL(38,2)) AS lifetime_revenue
FROM customers c LEFT JOIN per ON per.customer_id = c.id
WHERE per.last_sale IS NULL OR per.last_sale < (SELECT max(sold_at) FROM sales) - INTERVAL 365 DAY
""")

LATE_CART_LINES_SQL = f"""
WITH l AS (SELECT DISTINCT id, {Q.ts('created_at')} AS created_at FROM carts WHERE {Q.ts('created_at')} IS NOT NULL),
a AS (SELECT id, created_at,
             max(created_at) OVER (ORDER BY id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead FROM l)
SELECT id, created_at, CAST(epoch(ahead) - epoch(created_at) AS BIGINT) AS lateness_seconds FROM a
WHERE epoch(ahead) - epoch(created_at) > 86400
"""
