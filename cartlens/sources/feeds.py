"""Declared schemas of the raw feeds and readers for them.

The feeds arrive as Parquet tables, one folder or file per feed. Readers
project the declared columns with their declared types, so that a feed with
extra columns or a wider integer type still yields the documented schema and
the scan reads only what a query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cartlens.session import prefer_hash_joins, use_utc

_TYPES = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
    "DOUBLE": DoubleType(),
    "BINARY": BinaryType(),
    "DECIMAL(12,2)": DecimalType(12, 2),
}


def _schema(spec: str) -> StructType:
    """A StructType from ``"name TYPE, ..."`` without a running session."""
    fields = []
    for part in spec.split(", "):
        name, kind = part.split(" ", 1)
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "products": _schema("id BIGINT, name STRING, price STRING, sku STRING, created_at STRING"),
    "customers": _schema("id BIGINT, name STRING, created_at STRING"),
    "carts": _schema(
        "id BIGINT, product_id BIGINT, customer_id BIGINT, quantity INT, "
        "created_at STRING, delete_at STRING"
    ),
    "price_changes": _schema("product_id BIGINT, valid_from DATE, price DECIMAL(12,2)"),
    "customer_updates": _schema(
        "change_id BIGINT, id BIGINT, op STRING, name STRING, created_at STRING, "
        "changed_at TIMESTAMP"
    ),
    "movies": _schema("movie_id BIGINT, title STRING, genres STRING"),
    "ratings": _schema("user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP"),
    "archive_files": _schema(
        "path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY"
    ),
    "order_lines": _schema("cart_id BIGINT, order_id BIGINT, ordered_at TIMESTAMP"),
    "product_categories": _schema("product_id BIGINT, category_id BIGINT"),
    "downloads": _schema("link_id BIGINT, url STRING, requested_at TIMESTAMP"),
}

CART_COLUMNS = [f.name for f in SCHEMAS["carts"].fields]


def feed_path(base: str, name: str) -> str:
    """Location of feed ``name`` under a folder of feeds."""
    return f"{base.rstrip('/')}/{name}.parquet"


def conform_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared names, order and types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one feed from a folder of Parquet feeds with its declared schema."""
    use_utc(spark)
    df = spark.read.parquet(feed_path(base, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    prefer_hash_joins(spark)
    return conform_to(df, schema)
