"""Column helpers for keys, dates, labels and number formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_event_type(c: Column | str = "event_type_id") -> Column:
    """Event type label with surrounding whitespace removed and upper-cased; null stays null."""
    return F.upper(F.trim(_col(c)))


def date_from_key(c: Column | str = "date_id") -> Column:
    """Calendar date of a ``yyyyMMdd`` integer key."""
    key = _col(c)
    return F.make_date((key / 10000).cast("int"), ((key / 100) % 100).cast("int"), (key % 100).cast("int"))


def month_of_key(c: Column | str = "date_id") -> Column:
    """``yyyy-MM`` text of a ``yyyyMMdd`` integer key."""
    key = _col(c)
    return F.format_string("%04d-%02d", (key / 10000).cast("int"), ((key / 100) % 100).cast("int"))


def month_index(d: Column) -> Column:
    """Months since year 0 of a date, for month differences."""
    return F.year(d) * 12 + F.month(d)


def key_from_date(d: Column) -> Column:
    """``yyyyMMdd`` integer key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def lag_micros(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two timestamps in microseconds."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def plain_decimal(c: Column | str, scale: int = 2) -> Column:
    """Decimal as plain text with exactly ``scale`` places: no exponent, no grouping.

    A decimal column cast to string never uses an exponent in Spark, so casting to
    a decimal of the wanted scale and then to string gives e.g. ``-12.50``.
    """
    return _col(c).cast(f"decimal(38,{scale})").cast("string")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def strip_control(c: Column | str) -> Column:
    """Remove characters up to U+0020 (spaces, tabs, line breaks, control characters) from both ends.

    ``F.trim`` removes spaces only.
    """
    return F.regexp_replace(_col(c), "^[\\x00-\\x20]+|[\\x00-\\x20]+$", "")


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """The text without a leading ``prefix``; text without it is unchanged."""
    text = _col(c)
    return F.when(text.startswith(prefix), F.substring(text, len(prefix) + 1, 1 << 30)).otherwise(text)


def join_leading(parts: Column, sep: str) -> Column:
    """All elements of an array but the last, joined with ``sep``."""
    return F.array_join(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), sep)
