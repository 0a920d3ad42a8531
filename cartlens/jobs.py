"""Runnable jobs: each reads the feeds from a folder and returns its result.

Every function here takes ``(spark, feeds_dir)``, where ``feeds_dir`` holds one
Parquet table per feed (``carts.parquet``, ``products.parquet`` ...). Jobs that
write tables put them under :func:`cartlens.session.output_root` and return what
they wrote, read back. Everything else is a lazy plan over the feeds.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions import columns as C
from cartlens.operators import quality as Q
from cartlens.operators.dedup import conflicting_rows, consistent_rows, key_violations
from cartlens.plans import analytics as A
from cartlens.plans import customers as CU
from cartlens.plans import graph as G
from cartlens.plans import learning as ML
from cartlens.plans import lifecycle as L
from cartlens.plans import live_reports as LR
from cartlens.plans import mapping as MP
from cartlens.plans import model as M
from cartlens.plans import movies as MV
from cartlens.plans import orders as O
from cartlens.plans import pipeline as P
from cartlens.plans import prices as PR
from cartlens.plans import reports as R
from cartlens.plans import trends as T
from cartlens.plans.sales import sales_lines as _sales_lines
from cartlens.session import checkpoint_dir, job_folder, new_run_folder, output_root
from cartlens.sources import archives as AR
from cartlens.sources import jdbc
from cartlens.sources import warehouse as W
from cartlens.sources.csv_io import read_csv, write_csv
from cartlens.sources.feeds import CART_COLUMNS, SCHEMAS, read_feed
from cartlens.streaming import feeds as S


def _sales(spark: SparkSession, base: str, require_price: bool = True) -> DataFrame:
    carts = read_feed(spark, base, "carts")
    products = read_feed(spark, base, "products")
    customers = read_feed(spark, base, "customers")
    return _sales_lines(carts, products, customers, require_price=require_price)


def sales_lines(spark: SparkSession, base: str) -> DataFrame:
    """The sales view every analysis uses."""
    return _sales(spark, base)


def top_products_by_revenue(spark: SparkSession, base: str) -> DataFrame:
    """The ten best-selling products by revenue."""
    return A.top_products(_sales(spark, base), read_feed(spark, base, "products"), "revenue")


def top_products_by_units(spark: SparkSession, base: str) -> DataFrame:
    """The ten best-selling products by units."""
    return A.top_products(_sales(spark, base), read_feed(spark, base, "products"), "units")


def monthly_family_sales(spark: SparkSession, base: str) -> DataFrame:
    """Units and revenue per family and month, with the month-on-month change."""
    return A.monthly_family_sales(_sales(spark, base))


def customer_purchase_quantity(spark: SparkSession, base: str) -> DataFrame:
    """Lines, units and mean units per line for each buying customer."""
    return A.customer_purchase_quantity(_sales(spark, base))


def seasonal_family_sales(spark: SparkSession, base: str) -> DataFrame:
    """Seasonality of each family by month of year."""
    return A.seasonal_family_sales(_sales(spark, base))


def most_active_customers(spark: SparkSession, base: str) -> DataFrame:
    """The ten customers with most baskets, then revenue."""
    return A.most_active_customers(_sales(spark, base))


def purchase_frequency_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Baskets per buyer and days between baskets, per sign-up year."""
    return A.purchase_frequency_by_segment(_sales(spark, base))


def variation_preference_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """How segments prefer variations within a family."""
    return A.variation_preference_by_segment(_sales(spark, base))


def basket_size_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Lines, units and value per basket, per segment."""
    return A.basket_size_by_segment(_sales(spark, base))


def top_variations_per_family(spark: SparkSession, base: str) -> DataFrame:
    """The three variations with most units in each family."""
    return A.top_variations_per_family(_sales(spark, base))


def time_to_first_purchase(spark: SparkSession, base: str) -> DataFrame:
    """Days from catalogue date to first sale and to sales, per family."""
    return A.time_to_first_purchase(_sales(spark, base), read_feed(spark, base, "products"))


def customer_rfm(spark: SparkSession, base: str) -> DataFrame:
    """Recency, frequency and monetary value per buying customer."""
    return A.customer_rfm(_sales(spark, base))


def cart_abandonment_by_product(spark: SparkSession, base: str) -> DataFrame:
    """Removed versus kept cart lines per product."""
    return A.cart_abandonment_by_product(
        read_feed(spark, base, "carts"), read_feed(spark, base, "products")
    )


def signup_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Share of each sign-up cohort buying in each later month."""
    return A.signup_cohort_retention(_sales(spark, base), read_feed(spark, base, "customers"))


def sales_cube_family_year_segment(spark: SparkSession, base: str) -> DataFrame:
    """Sales for every subset of family, year and segment."""
    return A.sales_cube(_sales(spark, base))


def sku_family_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """One summary row per SKU family."""
    return A.sku_family_catalogue(read_feed(spark, base, "products"))


def product_engagement_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Products with the most and the fewest buyers."""
    return A.product_engagement_extremes(
        _sales(spark, base, require_price=False), read_feed(spark, base, "products")
    )


def approx_distinct_buyers_per_product(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct buyers per product."""
    return A.approx_distinct_buyers_per_product(_sales(spark, base))


def approx_monthly_active_customers(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct buyers per month."""
    return A.approx_monthly_active_customers(_sales(spark, base))


def approx_basket_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate basket value quantiles per segment."""
    return A.approx_basket_value_quantiles(_sales(spark, base))


# --- The load job's targets and the keyed warehouse -------------------------------------


def _feeds(spark: SparkSession, base: str):
    return (
        read_feed(spark, base, "products"),
        read_feed(spark, base, "customers"),
        read_feed(spark, base, "carts"),
    )


def _out(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def build_product(spark: SparkSession, base: str) -> DataFrame:
    """Load target ``product``: cart lines with known product and customer."""
    products, customers, carts = _feeds(spark, base)
    return M.build_product(products, customers, carts)


def build_product_variation(spark: SparkSession, base: str) -> DataFrame:
    """Load target ``product_variation`` with gap-free reproducible ids."""
    products, _, carts = _feeds(spark, base)
    return M.build_product_variation(M.numbered_variation_lines(products, carts))


def build_customer(spark: SparkSession, base: str) -> DataFrame:
    """Load target ``customer``."""
    return M.build_customer(read_feed(spark, base, "customers"))


def build_cart(spark: SparkSession, base: str) -> DataFrame:
    """Load target ``cart``, each line pointing at its own variation row."""
    products, _, carts = _feeds(spark, base)
    return M.build_cart(M.numbered_variation_lines(products, carts))


def cart_variation_fanout_summary(spark: SparkSession, base: str) -> DataFrame:
    """Size of a cart-to-variation join on product id alone, per product."""
    products, _, carts = _feeds(spark, base)
    return M.cart_variation_fanout_summary(carts, products)


def keyed_product(spark: SparkSession, base: str) -> DataFrame:
    """Declared product table."""
    products, customers, carts = _feeds(spark, base)
    return M.keyed_product(products, customers, carts)


def keyed_product_variation(spark: SparkSession, base: str) -> DataFrame:
    """Declared product_variation table."""
    products, _, carts = _feeds(spark, base)
    return M.keyed_product_variation(M.keyed_lines(carts, products))


def keyed_customer(spark: SparkSession, base: str) -> DataFrame:
    """Declared customer table."""
    return M.keyed_customer(read_feed(spark, base, "customers"))


def keyed_cart(spark: SparkSession, base: str) -> DataFrame:
    """Declared cart table."""
    products, _, carts = _feeds(spark, base)
    return M.keyed_cart(M.keyed_lines(carts, products))


def cart_lines_with_product(spark: SparkSession, base: str) -> DataFrame:
    """Every cart line with its product's raw fields."""
    products, _, carts = _feeds(spark, base)
    return M.cart_lines_with_product(carts, products)


def product_price_sku_parts(spark: SparkSession, base: str) -> DataFrame:
    """Every product's price as units and cents and its SKU as family and variation."""
    products = read_feed(spark, base, "products")
    return products.select(
        "id",
        C.sku_family("sku").alias("family"),
        C.sku_variation("sku").alias("variation"),
        C.price_units("price").alias("units"),
        C.price_cents("price").alias("cents"),
    )


def cart_time_epochs(spark: SparkSession, base: str) -> DataFrame:
    """Every cart line's times as Unix seconds, and the removal time back as a timestamp."""
    carts = read_feed(spark, base, "carts")
    delete_epoch = C.epoch_seconds("delete_at")
    return carts.select(
        "id",
        C.epoch_seconds("created_at").alias("create_epoch"),
        delete_epoch.alias("delete_epoch"),
        C.epoch_to_timestamp(delete_epoch).alias("delete_time"),
    )


def cart_preview(spark: SparkSession, base: str) -> DataFrame:
    """The first 20 cart rows in full-row order, numbered."""
    carts = read_feed(spark, base, "carts")
    return Q.preview(carts, CART_COLUMNS, 20)


def cart_data_transform(spark: SparkSession, base: str) -> DataFrame:
    """The nightly load: four targets as CSV folders (and database tables when configured)."""
    products, customers, carts = _feeds(spark, base)
    return P.cart_data_transform(
        products, customers, carts, _out(spark, "cart_data_transform"), jdbc.connection_from_env()
    )


def keyed_warehouse_load(spark: SparkSession, base: str) -> DataFrame:
    """Load and publish the declared warehouse, partitioned by year."""
    products, customers, carts = _feeds(spark, base)
    return P.keyed_warehouse_load(products, customers, carts, _out(spark, "warehouse"))


def warehouse_tables_load(spark: SparkSession, base: str) -> DataFrame:
    """Create and load the declared tables, to be queried by name; how far each column is filled."""
    products, customers, carts = _feeds(spark, base)
    return P.load_declared_tables(products, customers, carts, "cartlens", _out(spark, "declared"))


def warehouse_retention_run(spark: SparkSession, base: str) -> DataFrame:
    """Load the keyed warehouse, then archive what is over 730 days old in all its tables."""
    products, customers, carts = _feeds(spark, base)
    root = _out(spark, "retained_warehouse")
    P.keyed_warehouse_load(products, customers, carts, root)
    return P.apply_warehouse_retention(spark, root)


def cart_incremental_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the cart feed in batches of files; a later run loads only the files that came since."""
    carts = read_feed(spark, base, "carts")
    root = job_folder(output_root(spark), "cart_incremental_load", base)
    return P.incremental_cart_load(spark, root, P.file_batches(carts, root))


def cart_time_partitioned_write(spark: SparkSession, base: str) -> DataFrame:
    """Store the keyed cart table by year and month of creation; rows per partition."""
    products, _, carts = _feeds(spark, base)
    path = _out(spark, "cart_by_month")
    W.write_time_partitioned(M.keyed_cart(M.keyed_lines(carts, products)), path, "create_time")
    stored = spark.read.parquet(path)
    return stored.groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count"))


def cart_time_and_customer_layout(spark: SparkSession, base: str) -> DataFrame:
    """Store the keyed cart table by time and customer at once, for reports and look-ups alike; read it back."""
    products, _, carts = _feeds(spark, base)
    path, cart = _out(spark, "cart_by_time_and_customer"), M.keyed_cart(M.keyed_lines(carts, products))
    W.write_grid(cart, path, "create_time", "customer_id")
    return spark.read.parquet(path).select(cart.columns)


def customer_bucketed_write(spark: SparkSession, base: str) -> DataFrame:
    """Store customers as a table bucketed and sorted by id; read it back."""
    customers = read_feed(spark, base, "customers")
    return W.write_bucketed(
        customers, "customer_by_id", "id", 16, path=_out(spark, "customer_by_id")
    )


def csv_table_export(spark: SparkSession, base: str) -> DataFrame:
    """Export the customer target as header CSV parts and read it back."""
    path = _out(spark, "export") + "/target_customer.csv"
    write_csv(M.build_customer(read_feed(spark, base, "customers")), path)
    return read_csv(spark, path, P.TARGET_SCHEMAS["customer"])


# --- Feed quality ------------------------------------------------------------------------


def conform_products(spark: SparkSession, base: str) -> DataFrame:
    """Product rows cast to declared types; rejected rows go to the quarantine."""
    products = read_feed(spark, base, "products")
    Q.rejected(products, Q.product_checks(), "products").write.mode("overwrite").parquet(
        _out(spark, "quarantine/products")
    )
    return Q.conform_products(products)


def conform_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customer rows cast to declared types; rejected rows go to the quarantine."""
    customers = read_feed(spark, base, "customers")
    Q.rejected(customers, Q.customer_checks(), "customers").write.mode("overwrite").parquet(
        _out(spark, "quarantine/customers")
    )
    return Q.conform_customers(customers)


def conform_carts(spark: SparkSession, base: str) -> DataFrame:
    """Cart rows cast to declared types; rejected rows go to the quarantine."""
    carts = read_feed(spark, base, "carts")
    Q.rejected(carts, Q.cart_checks(), "carts").write.mode("overwrite").parquet(
        _out(spark, "quarantine/carts")
    )
    return Q.conform_carts(carts)


def rejected_feed_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every feed value failing its declared type or length."""
    products, customers, carts = _feeds(spark, base)
    return Q.rejected_feed_rows(products, customers, carts)


def cart_key_violations(spark: SparkSession, base: str) -> DataFrame:
    """Cart ids that are NULL or delivered more than once."""
    return key_violations(read_feed(spark, base, "carts"), "id")


def orphan_cart_lines(spark: SparkSession, base: str) -> DataFrame:
    """Cart lines with a missing or unknown product or customer."""
    products, customers, carts = _feeds(spark, base)
    return Q.orphan_cart_lines(carts, products, customers)


def invalid_cart_timelines(spark: SparkSession, base: str) -> DataFrame:
    """Cart lines with missing, malformed or reversed times."""
    return Q.invalid_cart_timelines(read_feed(spark, base, "carts"))


def duplicate_sku_report(spark: SparkSession, base: str) -> DataFrame:
    """SKUs carried by more than one product."""
    return Q.duplicate_sku_report(read_feed(spark, base, "products"))


def cart_line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per consistently delivered cart id; conflicting ids go to the quarantine."""
    carts = read_feed(spark, base, "carts")
    conflicting_rows(carts, "id").write.mode("overwrite").parquet(
        _out(spark, "quarantine/cart_conflicts")
    )
    return consistent_rows(carts, "id")


def feed_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-column profile of the three source feeds."""
    products, customers, carts = _feeds(spark, base)
    return Q.feed_quality_report(products, customers, carts)


# --- Customers ---------------------------------------------------------------------------


def customer_upsert_merge(spark: SparkSession, base: str) -> DataFrame:
    """Apply the change feed and publish the result as a new customer version."""
    customers = read_feed(spark, base, "customers")
    updates = read_feed(spark, base, "customer_updates")
    root = _out(spark, "customer_versions")
    version = W.new_version()
    path = W.version_path(root, version, "customer")
    CU.apply_changes(customers, updates).write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    W.commit_version(spark, root, version, {"customer": written.count()})
    return W.read_published(spark, root, "customer")


def customer_scd2_history(spark: SparkSession, base: str, batches: int = 2) -> DataFrame:
    """Every version of every customer, kept as a history table updated batch by batch.

    The loaded customers form the first version; the change feed is applied in
    ``batches`` slices of change id, each adding versions and closing earlier
    ones. A slice writes only the versions of the customers it changes.
    """
    customers = read_feed(spark, base, "customers")
    updates = read_feed(spark, base, "customer_updates")
    root = new_run_folder(output_root(spark), "customer_history")
    W.publish_state(CU.scd2_history(customers, updates.limit(0)), root, 0)
    bounds = updates.agg(F.min("change_id").alias("lo"), F.max("change_id").alias("hi")).first()
    slices = []
    if bounds["lo"] is not None:
        lo, hi = int(bounds["lo"]), int(bounds["hi"])
        width = (hi - lo) // batches + 1
        slices = [(lo + i * width, lo + (i + 1) * width) for i in range(batches)]
    for i, (a, b) in enumerate(slices):
        batch = updates.filter((F.col("change_id") >= a) & (F.col("change_id") < b))
        changed = CU.scd2_changes(W.read_current(spark, root, CU.VERSION_KEYS), batch)
        W.append_changes(changed, root, i, CU.VERSION_KEYS)
    return W.read_current(spark, root, CU.VERSION_KEYS)


def customer_table_restore(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the customer table from the archived exports and the change feed, and store it."""
    files = AR.landed_files(read_feed(spark, base, "archive_files"))
    exports = AR.exported_rows(AR.zip_members(files)).filter(F.col("error").isNull())
    dated = exports.join(files.select("path", "modification_time"), "path")
    path = _out(spark, "restored_customers")
    CU.restore_customers(dated, read_feed(spark, base, "customer_updates")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_snapshot_as_of(spark: SparkSession, base: str, as_of: str = "2024-11-01 00:00:00") -> DataFrame:
    """The customer table as it stood at ``as_of`` (UTC)."""
    customers = read_feed(spark, base, "customers")
    updates = read_feed(spark, base, "customer_updates")
    return CU.snapshot_as_of(customers, updates, F.to_timestamp(F.lit(as_of)))


def customer_duplicate_names(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose names match after Unicode and case normalisation."""
    return CU.duplicate_names(read_feed(spark, base, "customers"))


# --- Prices ------------------------------------------------------------------------------


def _intervals(spark: SparkSession, base: str) -> DataFrame:
    return PR.price_intervals(read_feed(spark, base, "products"), read_feed(spark, base, "price_changes"))


def price_history_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Each product's price validity intervals."""
    return _intervals(spark, base).select("product_id", "valid_from", "valid_to", "price")


def sales_at_effective_price(spark: SparkSession, base: str) -> DataFrame:
    """Every sale valued at the price in force on its day."""
    priced = PR.sales_at_effective_price(_sales(spark, base, require_price=False), _intervals(spark, base))
    return priced.select("cart_id", "product_id", "sold_at", "quantity", "price", "revenue")


def price_change_impact(spark: SparkSession, base: str) -> DataFrame:
    """Sales in the 180 days before and after each price change."""
    iv = _intervals(spark, base)
    priced = PR.sales_at_effective_price(_sales(spark, base, require_price=False), iv)
    return PR.price_change_impact(priced, iv)


# --- Lifecycle ---------------------------------------------------------------------------


def cart_retention_split(spark: SparkSession, base: str) -> DataFrame:
    """Keep cart rows of the last 730 days (or with no time); archive the rest."""
    carts = read_feed(spark, base, "carts")
    kept, expired = L.retention_split(carts)
    root = _out(spark, "retention")
    expired.write.mode("overwrite").parquet(f"{root}/archive")
    live = kept.withColumn("created_ts", C.parse_time("created_at"))
    W.write_time_partitioned(live, f"{root}/live", "created_ts", grain="month")
    return spark.read.parquet(f"{root}/live").select(*CART_COLUMNS)


def end_of_life_products(spark: SparkSession, base: str) -> DataFrame:
    """Products without a sale in the last 180 days."""
    return L.end_of_life_products(
        read_feed(spark, base, "products"), _sales(spark, base, require_price=False)
    )


def discontinued_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customers without a sale in the last 365 days."""
    return L.discontinued_customers(read_feed(spark, base, "customers"), _sales(spark, base))


def late_cart_lines(spark: SparkSession, base: str) -> DataFrame:
    """Cart lines created more than a day before lines delivered ahead of them."""
    return L.late_lines(read_feed(spark, base, "carts"))


# --- Movies ------------------------------------------------------------------------------


def movie_catalogue_parse(spark: SparkSession, base: str) -> DataFrame:
    """Movie titles split into name and year, genres into a list."""
    return MV.parse_catalogue(read_feed(spark, base, "movies"))


def movie_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per movie: ratings, mean rating, latest rating time."""
    return MV.rating_summary(read_feed(spark, base, "movies"), read_feed(spark, base, "ratings"))


def latest_rating_per_user_movie(spark: SparkSession, base: str) -> DataFrame:
    """Each user's current rating of each movie."""
    return MV.latest_ratings(read_feed(spark, base, "ratings"))


def top_movies_per_genre_decade(spark: SparkSession, base: str) -> DataFrame:
    """The ten most-rated movies per genre and decade of rating."""
    return MV.top_movies_per_genre_decade(
        read_feed(spark, base, "movies"), read_feed(spark, base, "ratings")
    )


# --- Files -------------------------------------------------------------------------------


def download_file_names(spark: SparkSession, base: str) -> DataFrame:
    """The file name each download link is saved under."""
    downloads = read_feed(spark, base, "downloads")
    return downloads.select("link_id", C.url_file_name("url").alias("file_name"))


# --- Streams -----------------------------------------------------------------------------


def _stream_folders(spark: SparkSession, name: str, base: str) -> tuple[str, str]:
    """Table and progress of a stream job, side by side, found again by its next run."""
    root = job_folder(output_root(spark), name, base)
    return f"{root}/table", f"{root}/progress"


def stream_cart_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the cart feed as a stream, each distinct row once."""
    out, ckpt = _stream_folders(spark, "stream_cart_ingest", base)
    S.ingest_distinct(S.read_feed_stream(spark, S.feed_source(base, "carts"), "carts"), out, ckpt)
    return spark.read.schema(SCHEMAS["carts"]).parquet(out)


def stream_hourly_sales(spark: SparkSession, base: str) -> DataFrame:
    """Hourly sales totals maintained from the cart stream."""
    out, ckpt = _stream_folders(spark, "stream_hourly_sales", base)
    lines = S.read_feed_stream(spark, S.feed_source(base, "carts"), "carts")
    products, customers = read_feed(spark, base, "products"), read_feed(spark, base, "customers")
    S.keep_totals(lines, lambda new: S.hourly_sales(new, products, customers), out, ckpt, ["window_start"])
    return W.read_current(spark, out, ["window_start"])


def stream_cart_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Shopping sessions per customer maintained from the cart stream."""
    out, ckpt = _stream_folders(spark, "stream_cart_sessions", base)
    lines = S.read_feed_stream(spark, S.feed_source(base, "carts"), "carts")
    S.keep_sessions(lines, out, ckpt)
    return W.read_current(spark, out, S.SESSION_KEYS)


def stream_open_cart_contents(spark: SparkSession, base: str) -> DataFrame:
    """Open cart lines and units per customer maintained from the cart stream."""
    out, ckpt = _stream_folders(spark, "stream_open_cart_contents", base)
    lines = S.read_feed_stream(spark, S.feed_source(base, "carts"), "carts")
    S.keep_totals(lines, S.open_cart_contents, out, ckpt, ["customer_id"])
    return W.read_current(spark, out, ["customer_id"])


def stream_customer_changes(spark: SparkSession, base: str) -> DataFrame:
    """The customer table kept current from the change stream."""
    out, ckpt = _stream_folders(spark, "stream_customer_changes", base)
    changes = S.read_feed_stream(spark, S.feed_source(base, "customer_updates"), "customer_updates")
    S.apply_customer_changes(read_feed(spark, base, "customers"), changes, out, ckpt)
    return W.read_current(spark, out, ["id"])


def stream_ordered_lines(spark: SparkSession, base: str) -> DataFrame:
    """Cart lines matched with their orders from both streams."""
    out, ckpt = _stream_folders(spark, "stream_ordered_lines", base)
    lines, orders = (S.read_feed_stream(spark, S.feed_source(base, n), n) for n in ("carts", "order_lines"))
    S.match_ordered_lines(lines, orders, out, ckpt)
    return S.read_ordered_lines(spark, out)


def stream_movie_rating_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rating counts per movie and decade maintained from the rating stream."""
    out, ckpt = _stream_folders(spark, "stream_movie_rating_counts", base)
    ratings = S.read_feed_stream(spark, S.feed_source(base, "ratings"), "ratings")
    S.keep_totals(ratings, S.rating_counts, out, ckpt, ["movie_id", "decade"])
    return W.read_current(spark, out, ["movie_id", "decade"])


# --- Co-purchase graph and basket mining ---------------------------------------------------


def co_purchased_product_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Product pairs sharing at least two baskets."""
    checkpoint_dir(spark)
    return G.product_pairs(G.basket_products(_sales(spark, base)).checkpoint(), min_baskets=2)


def copurchase_components(spark: SparkSession, base: str) -> DataFrame:
    """Clusters of products connected through shared baskets."""
    checkpoint_dir(spark)
    items = G.basket_products(_sales(spark, base)).checkpoint()
    cc = G.connected_components(G.vertices(items), G.star_edges(items))
    return cc.select(F.col("v").alias("product_id"), "component_id")


def product_copurchase_rank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of products in the co-purchase graph."""
    checkpoint_dir(spark)
    items = G.basket_products(_sales(spark, base)).checkpoint()
    return G.basket_rank(items).select(F.col("v").alias("product_id"), "rank")


def frequent_family_itemsets(spark: SparkSession, base: str) -> DataFrame:
    """Families that often share a basket, with support."""
    return G.family_itemsets(_sales(spark, base))


# --- Learned models ------------------------------------------------------------------------

RATING_CUTOFF = "2023-01-01 00:00:00"
CHURN_CUTOFFS = {f"{year}-01-01 00:00:00": f"{year - 1}-01-01 00:00:00" for year in range(2021, 2025)}


def movie_rating_model(spark: SparkSession, base: str) -> DataFrame:
    """Predicted ratings for the current ratings given after the cutoff."""
    train, test = ML.rating_split(read_feed(spark, base, "ratings"), RATING_CUTOFF)
    return ML.predict_ratings(train, test)


def movie_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Ten unseen movies for every user with ratings before the cutoff."""
    train, _ = ML.rating_split(read_feed(spark, base, "ratings"), RATING_CUTOFF)
    return ML.recommend(train, read_feed(spark, base, "movies"))


def customer_behaviour_segments(spark: SparkSession, base: str) -> DataFrame:
    """Five segments of buying customers by how recently, how often and for how much they buy."""
    return ML.behaviour_segments(A.customer_rfm(_sales(spark, base)))


def customer_churn_model(spark: SparkSession, base: str) -> DataFrame:
    """Churn probability of every customer buying before each cutoff, with the outcome."""
    return ML.churn_by_cutoff(_sales(spark, base), CHURN_CUTOFFS)


def family_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Forecast of each family's units for the last quarter of 2024."""
    train_end = 2024 * 12 + 8
    horizon = 3
    sales = _sales(spark, base).filter(F.col("family").isNotNull())
    m = (F.year("sold_on") * 12 + F.month("sold_on") - 1).cast("int")
    checkpoint_dir(spark)
    actual = sales.groupBy("family", m.alias("m")).agg(F.sum("quantity").alias("units")).checkpoint()
    first = actual.filter(F.col("m") <= train_end).groupBy("family").agg(F.min("m").alias("first"))
    grid = first.select(
        "family", F.explode(F.sequence("first", F.lit(train_end + horizon))).alias("m")
    )
    monthly = grid.join(actual, ["family", "m"], "left").select(
        "family", "m", F.coalesce("units", F.lit(0)).cast("bigint").alias("units")
    )
    fc = ML.family_forecast(monthly.filter(F.col("m") <= train_end), train_end, horizon)
    out = monthly.filter(F.col("m") > train_end).join(fc, ["family", "m"])
    month = F.make_date((F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1))
    return out.select(
        "family", month.alias("month"), F.col("units").alias("actual_units"), "forecast_units"
    )


# --- Configured loads ----------------------------------------------------------------------

CONFIG_DIR = Path(__file__).parent / "configs"


def template_mapping_load(spark: SparkSession, base: str) -> DataFrame:
    """A cart-line report built from the bundled mapping template."""
    products, customers, carts = _feeds(spark, base)
    template = MP.load_config(CONFIG_DIR / "cart_line_report.json")
    sources = {"products": products, "customers": customers, "carts": carts}
    return MP.template_mapping(sources, template)


def config_target_load(spark: SparkSession, base: str) -> DataFrame:
    """Daily family sales created and loaded from the bundled target configuration."""
    products, customers, carts = _feeds(spark, base)
    config = MP.load_config(CONFIG_DIR / "daily_family_sales.json")
    sources = {"products": products, "customers": customers, "carts": carts}
    return MP.target_from_config(sources, config, _out(spark, "configured"))


# --- Further analyses ----------------------------------------------------------------------


def sales_reports_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Store every sales, customer and product report anew; the rows of each."""
    reports = R.sales_reports(*_feeds(spark, base), read_feed(spark, base, "price_changes"))
    return R.refresh_reports(reports, _out(spark, "reports"))


def order_baskets(spark: SparkSession, base: str) -> DataFrame:
    """What each order holds, by order number."""
    return O.order_baskets(_sales(spark, base), read_feed(spark, base, "order_lines"))


def next_purchase_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Product categories that customers often order one after another."""
    baskets = order_baskets(spark, base)
    return O.next_purchases(baskets, read_feed(spark, base, "product_categories"))


def family_association_rules(spark: SparkSession, base: str) -> DataFrame:
    """Which product families lead to which in the same order."""
    return O.family_rules(_sales(spark, base), read_feed(spark, base, "order_lines"))


def hot_key_report(spark: SparkSession, base: str) -> DataFrame:
    """The products and customers with the largest shares of cart lines."""
    return A.hot_keys(read_feed(spark, base, "carts"))


def buyers_from_daily_sketches(spark: SparkSession, base: str) -> DataFrame:
    """Distinct buyers per product from stored daily sketches, merged over the history."""
    path = _out(spark, "buyer_sketches")
    sketches = A.daily_buyer_sketches(_sales(spark, base)).withColumn("month", F.trunc("sold_on", "month"))
    sketches.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(path)
    return A.buyers_from_sketches(spark.read.parquet(path))


def sales_with_customer_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each sale with its customer's name, deletion mark and segment as they were at that moment."""
    updates, segments = read_feed(spark, base, "customer_updates"), read_feed(spark, base, "customer_segments")
    return CU.sales_as_of(_sales(spark, base), read_feed(spark, base, "customers"), updates, segments)


def family_sales_turning_points(spark: SparkSession, base: str) -> DataFrame:
    """Months in which a family's sales moved to a lastingly higher or lower level."""
    return T.turning_points(_sales(spark, base))


REPORT_BATCHES = 3


def sales_reports_from_changes(spark: SparkSession, base: str) -> DataFrame:
    """Bring the sales reports up to date batch by batch, in order of delivery; sales per segment and month.

    The reports lie in a new folder under the output root for each run.
    """
    products, customers, carts = _feeds(spark, base)
    root = new_run_folder(output_root(spark), "live_reports")
    LR.start(spark, root, customers)
    shares = [i / REPORT_BATCHES for i in range(1, REPORT_BATCHES)]
    feeds = [(carts, "id"), (read_feed(spark, base, "customer_updates"), "change_id")]
    bounds = [feed.approxQuantile(column, shares, 0.01) for feed, column in feeds]
    for number in range(1, REPORT_BATCHES + 1):
        part = [
            feed.filter(sum((F.col(column) > b).cast("int") for b in at) == number - 1) if at else feed.filter(F.lit(number == 1))
            for (feed, column), at in zip(feeds, bounds)
        ]
        LR.apply_batch(spark, root, products, *part, number)
    return W.read_published(spark, root, "segment_months")
