"""The regular report run: every sales, customer and product report from one state of the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.quality import table_row_counts
from cartlens.plans import analytics as A
from cartlens.plans import prices as PR
from cartlens.plans.sales import sales_lines
from cartlens.session import stored


def sales_reports(
    products: DataFrame, customers: DataFrame, carts: DataFrame, price_changes: DataFrame
) -> dict[str, DataFrame]:
    """Each report by name. The sales view is computed once and shared by all of them."""
    every_sale = stored(sales_lines(carts, products, customers, require_price=False), "sales")
    sales = every_sale.filter(F.col("price").isNotNull())
    intervals = PR.price_intervals(products, price_changes)
    return {
        "top_products_by_units": A.top_products(sales, products, "units"),
        "top_products_by_revenue": A.top_products(sales, products, "revenue"),
        "monthly_family_sales": A.monthly_family_sales(sales),
        "customer_purchase_quantity": A.customer_purchase_quantity(sales),
        "seasonal_family_sales": A.seasonal_family_sales(sales),
        "most_active_customers": A.most_active_customers(sales),
        "purchase_frequency_by_segment": A.purchase_frequency_by_segment(sales),
        "variation_preference_by_segment": A.variation_preference_by_segment(sales),
        "basket_size_by_segment": A.basket_size_by_segment(sales),
        "top_variations_per_family": A.top_variations_per_family(sales),
        "price_change_impact": PR.price_change_impact(PR.sales_at_effective_price(every_sale, intervals), intervals),
        "product_engagement_extremes": A.product_engagement_extremes(every_sale, products),
        "time_to_first_purchase": A.time_to_first_purchase(sales, products),
    }


def refresh_reports(reports: dict[str, DataFrame], root: str) -> DataFrame:
    """Replace the stored table of each report under ``root``; returns the rows each then holds."""
    stored = {}
    for name, report in reports.items():
        path = f"{root.rstrip('/')}/{name}"
        report.write.mode("overwrite").parquet(path)
        stored[name] = report.sparkSession.read.schema(report.schema).parquet(path)
    return table_row_counts(stored).withColumnRenamed("table_name", "report")
