"""DuckDB spellings of the column functions, for the queries' SQL statements.

Each query that can be stated in plain SQL carries that statement beside its
code; the tests run it in DuckDB over the same tables and compare. These
helpers keep the text parsing rules identical in both: exact formats only,
NULL for anything malformed.
"""

from __future__ import annotations

TIME_RE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
DATE_RE = r"\d{4}-\d{2}-\d{2}"
PRICE_RE = r"-?\d+(\.\d{1,2})?"
NUMBER_RE = r"[+-]?(\d+\.?\d*|\.\d+)"


def ts(x: str) -> str:
    """Timestamp of an exact ``yyyy-MM-dd HH:mm:ss`` text, else NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '{TIME_RE}') THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END)"


def day(x: str) -> str:
    """Date of an exact ``yyyy-MM-dd`` text, else NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '{DATE_RE}') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"


def epoch(x: str) -> str:
    """Unix seconds of an exact ``yyyy-MM-dd HH:mm:ss`` text, else NULL."""
    return f"CAST(epoch({ts(x)}) AS BIGINT)"


def price(x: str) -> str:
    """Trimmed price text with at most two decimals as DECIMAL(12,2), else NULL."""
    return f"(CASE WHEN regexp_full_match(trim({x}), '{PRICE_RE}') THEN TRY_CAST(trim({x}) AS DECIMAL(12,2)) END)"


def number(x: str) -> str:
    """Trimmed text holding a plain decimal number, else NULL."""
    return f"(CASE WHEN regexp_full_match(trim({x}), '{NUMBER_RE}') THEN TRY_CAST(trim({x}) AS DECIMAL(38,10)) END)"


def units(x: str) -> str:
    """Whole units of a price text, truncated toward zero."""
    return f"TRY_CAST(trunc({number(x)}) AS INTEGER)"


def cents(x: str) -> str:
    """Cents of a price text, truncated toward zero, with its sign."""
    return f"TRY_CAST(trunc(({number(x)} - trunc({number(x)})) * 100) AS INTEGER)"


def family_raw(x: str) -> str:
    """Text before the first '-' (whole text without one)."""
    return f"split_part({x}, '-', 1)"


def variation_raw(x: str) -> str:
    """Second '-'-separated token, NULL without '-'."""
    return f"(CASE WHEN strpos({x}, '-') > 0 THEN split_part({x}, '-', 2) END)"


def family(x: str) -> str:
    """Family of the trimmed, lower-cased SKU; NULL when empty."""
    return f"nullif(split_part(lower(trim({x})), '-', 1), '')"


def variation(x: str) -> str:
    """Variation of the trimmed, lower-cased SKU."""
    return variation_raw(f"lower(trim({x}))")


# Cart ids whose deliveries all agree, one row each.
LINES_CTE = "lines AS (SELECT * FROM (SELECT DISTINCT * FROM carts) QUALIFY count(*) OVER (PARTITION BY id) = 1)"
