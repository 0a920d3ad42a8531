"""Column expressions for the feeds' text values.

All are built-in Spark expressions, so they run inside whole-stage codegen.
NULL or malformed input gives NULL rather than an error, with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text formats of the feeds.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
# A price with at most two decimal places, optionally negative.
PRICE_PATTERN = r"^-?\d+(\.\d{1,2})?$"
# Any plain decimal number, for splitting a price into units and cents.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"
# Length limit of the warehouse's text columns, in characters.
TEXT_LIMIT = 50


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str) -> Column:
    """Text in exactly ``yyyy-MM-dd HH:mm:ss`` to a timestamp, else NULL."""
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), F.try_to_timestamp(c, F.lit(TIME_FORMAT)))


def parse_date(c: Column | str) -> Column:
    """Text in exactly ``yyyy-MM-dd`` forming a real date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.to_date(F.try_to_timestamp(c, F.lit(DATE_FORMAT))))


def epoch_seconds(c: Column | str) -> Column:
    """Unix seconds (64-bit) of a ``yyyy-MM-dd HH:mm:ss`` text read as UTC."""
    return F.unix_timestamp(parse_time(c)).cast("bigint")


def epoch_to_timestamp(c: Column | str) -> Column:
    """Unix seconds back to a timestamp."""
    return F.timestamp_seconds(_col(c))


def parse_price(c: Column | str) -> Column:
    """Trimmed price text with at most two decimals as DECIMAL(12,2), else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PRICE_PATTERN), t.try_cast("decimal(12,2)"))


def parse_number(c: Column | str) -> Column:
    """Trimmed text holding any plain decimal number, cut after two decimals, else NULL.

    The cut is made in the text, so no digit beyond it can round the result.
    """
    t = F.trim(_col(c))
    cut = F.regexp_extract(t, r"^[+-]?\d*\.?\d{0,2}", 0)
    return F.when(t.rlike(NUMBER_PATTERN), cut.try_cast("decimal(38,2)"))


def price_units(c: Column | str) -> Column:
    """Whole currency units of a price text, truncated toward zero."""
    return parse_number(c).try_cast("int")


def price_cents(c: Column | str, exact: bool = True) -> Column:
    """Fraction of a price times 100, truncated toward zero, with its sign.

    ``exact=False`` reproduces the old load job, which took the fraction of a
    double and so lost a cent on about half of all prices.
    """
    if exact:
        value = parse_number(c)
        return ((value % 1) * 100).try_cast("int")
    text = F.trim(_col(c))
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return ((value % 1) * 100).try_cast("int")


def sku_family(c: Column | str, sep: str = "-") -> Column:
    """Text before the first separator, or the whole SKU if it has none."""
    return F.substring_index(_col(c), sep, 1)


def sku_variation(c: Column | str, sep: str = "-") -> Column:
    """Second separator-delimited token: ``a-b-c`` gives ``b``, ``abc`` NULL."""
    return F.get(F.split(_col(c), _regex_quote(sep)), 1)


def normal_sku(c: Column | str) -> Column:
    """SKU trimmed and lower-cased, so case and blanks do not split it."""
    return F.lower(F.trim(_col(c)))


def normal_family(c: Column | str) -> Column:
    """Family of the normalised SKU; NULL when the SKU or the family is empty."""
    fam = sku_family(normal_sku(c))
    return F.when(fam != "", fam)


def normal_variation(c: Column | str) -> Column:
    """Variation of the normalised SKU; NULL when it has no separator."""
    return sku_variation(normal_sku(c))


def too_long(c: Column | str, limit: int = TEXT_LIMIT) -> Column:
    """True when a text has more than ``limit`` Unicode characters."""
    return F.char_length(_col(c)) > limit


def url_file_name(c: Column | str) -> Column:
    """File name a link is saved under.

    Percent escapes are decoded as UTF-8, ``+`` stays ``+`` and an invalid
    escape stays literal; everything from the first ``?`` on is cut and the
    text after the last ``/`` is the name.
    """
    raw = _col(c)
    escaped = F.regexp_replace(
        F.regexp_replace(raw, r"%(?![0-9A-Fa-f]{2})", "%25"), r"\+", "%2B"
    )
    decoded = F.coalesce(F.try_url_decode(escaped), raw)
    before_query = F.substring_index(decoded, "?", 1)
    return F.substring_index(before_query, "/", -1)


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
