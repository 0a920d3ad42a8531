"""Header CSV feeds and exports.

Both directions use the same dialect: UTF-8, a header line, fields quoted with
``"`` when they hold a comma, quote or line break, a quote doubled inside, NULL
as an empty field and the empty string as ``""``. Blanks around values are
kept. Files whose names start with ``.`` or ``_`` are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An unquoted empty field reads as NULL and a quoted "" as the empty string only
# while no field text equals the NULL marker, so the marker is set to a character
# that never occurs in the feeds.
READ_OPTIONS = {**DIALECT, "nullValue": "\u0000", "multiLine": "true", "mode": "PERMISSIVE"}
WRITE_OPTIONS = {**DIALECT, "nullValue": "", "emptyValue": '""'}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a folder of header CSV files with a declared schema (no inference).

    ``multiLine`` lets quoted fields hold line breaks; each file is then read
    by one task, so a feed should arrive as many moderately sized files.
    """
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the folder ``path`` with header CSV parts of ``df``."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
