"""Configured loads: targets described by a mapping template or a configuration file.

A *mapping template* names a driving source, the sources joined to it (with
join conditions as Spark SQL expressions), an optional filter, the target's
columns as Spark SQL expressions over the aliased sources and, optionally, a
grouping with aggregate expressions. It is turned into
ordinary DataFrame joins and projections, so Catalyst prunes columns and pushes
the filter down exactly as for hand-written code.

A *target configuration* adds the target's declared schema (DDL), file format
and partition columns. Loading casts every column to its declared type; rows
where a non-NULL value does not cast are quarantined instead of loaded.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens.functions import sql_exprs as Q
from cartlens.sources.csv_io import READ_OPTIONS, WRITE_OPTIONS

FORMATS = ("parquet", "orc", "json", "csv")


def template_mapping(sources: Mapping[str, DataFrame], template: Mapping[str, Any]) -> DataFrame:
    """Build a target DataFrame from ``sources`` as the template describes."""
    base = template["from"]
    df = sources[base["source"]].alias(base.get("alias", base["source"]))
    for j in template.get("joins", []):
        other = sources[j["source"]].alias(j.get("alias", j["source"]))
        df = df.join(other, F.expr(j["on"]), j.get("how", "inner"))
    if template.get("filter"):
        df = df.filter(F.expr(template["filter"]))
    columns = template["columns"]
    out = df.select([F.expr(expr).alias(name) for name, expr in columns.items()])
    if template.get("group_by"):
        aggs = [F.expr(expr).alias(name) for name, expr in template["aggregates"].items()]
        out = out.groupBy(*template["group_by"]).agg(*aggs)
    return out


def load_config(path: str | Path) -> dict[str, Any]:
    """Read a target configuration (JSON)."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def conform_to_schema(df: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Cast ``df`` to ``schema``: (rows whose values all cast, rows that do not)."""
    casts = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields}
    failed = [F.col(name).isNotNull() & cast.isNull() for name, cast in casts.items()]
    bad = F.lit(False)
    for cond in failed:
        bad = bad | cond
    tagged = df.withColumn("_bad", bad)
    good = tagged.filter(~F.col("_bad")).select([c.alias(n) for n, c in casts.items()])
    rejected = tagged.filter(F.col("_bad")).drop("_bad")
    return good, rejected


def target_from_config(
    sources: Mapping[str, DataFrame], config: Mapping[str, Any], root: str
) -> DataFrame:
    """Create and load the configured target under ``root``; return it read back.

    ``config["sources"]`` may derive further sources by template first. Rows
    that do not fit the declared schema are written beside it as
    ``<name>_rejected``. The format is one of parquet, orc, json or csv.
    """
    name = config["name"]
    fmt = config.get("format", "parquet")
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}")
    schema = StructType.fromDDL(config["schema"])
    available = dict(sources)
    for derived, template in config.get("sources", {}).items():
        available[derived] = template_mapping(available, template)
    good, rejected = conform_to_schema(template_mapping(available, config["mapping"]), schema)
    parts = list(config.get("partition_by", []))
    path = f"{root.rstrip('/')}/{name}"
    writer = (good.hint("rebalance", *parts) if parts else good).write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**WRITE_OPTIONS)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.save(path)
    rejected.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}_rejected")
    reader = good.sparkSession.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.options(**READ_OPTIONS)
    return reader.load(path).select([f.name for f in schema.fields])


# Equivalent statements in DuckDB SQL for the bundled template and configuration.

CART_LINE_REPORT_SQL = f"""
SELECT c.id AS cart_id, c.product_id, p.name AS product_name, c.customer_id, u.name AS customer_name,
       c.quantity, TRY_CAST(trim(p.price) AS DECIMAL(12,2)) AS list_price, {Q.ts('c.created_at')} AS created_at,
       c.delete_at IS NOT NULL AS removed
FROM carts c JOIN products p ON c.product_id = p.id LEFT JOIN customers u ON c.customer_id = u.id
WHERE c.quantity > 0
"""

DAILY_FAMILY_SALES_SQL = f"""
WITH l AS (
  SELECT nullif(lower(split_part(trim(p.sku), '-', 1)), '') AS family,
         CAST({Q.ts('c.created_at')} AS DATE) AS sale_day, c.quantity
  FROM carts c JOIN products p ON c.product_id = p.id WHERE c.delete_at IS NULL AND c.quantity > 0
)
SELECT family, sale_day, CAST(year(sale_day) AS INTEGER) AS sale_year, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units
FROM l GROUP BY family, sale_day
"""


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, rename, derive and order columns: target name to Spark SQL expression."""
    return df.select([F.expr(expr).alias(name) for name, expr in mapping.items()])
