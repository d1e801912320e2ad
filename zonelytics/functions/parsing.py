"""Column expressions for parsing, normalising and rounding raw text.

All helpers build native Spark expressions (no Python UDFs), so they run
inside whole-stage code generation where Spark supports it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null tokens used by the ridership profile: compared case-insensitively after trimming.
PROFILE_NULL_TOKENS = ("", "null", "na", "n/a")

# Null tokens used by the arrest cleaning job: compared case-insensitively, untrimmed.
ARREST_NULL_TOKENS = ("na", "null")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, line breaks)."""
    return F.btrim(_c(col), F.lit(" \t\n\x0b\f\r"))


def strip_ctl(col: Column | str) -> Column:
    """Remove leading and trailing characters up to and including the space."""
    return F.btrim(_c(col), F.lit("".join(map(chr, range(0x21)))))


def empty_to_null(col: Column | str) -> Column:
    col = _c(col)
    return F.when(col != "", col)


def blank_to_null(col: Column | str) -> Column:
    """NULL when the value is empty or only spaces; otherwise the value as written."""
    col = _c(col)
    return F.when(strip_ctl(col) != "", col)


def is_signed_digits(col: Column | str) -> Column:
    """True when the text is an optionally signed string of decimal digits."""
    return _c(col).rlike(r"^[+-]?[0-9]+$")


def parse_count(col: Column | str) -> Column:
    """Parse a count written with optional thousands separators, such as ``1,234``.

    Commas are removed and the text is trimmed; anything but an optionally
    signed run of digits (``12.0``, ``1_000``, ``NA``) gives NULL.
    """
    cleaned = strip_ws(F.replace(_c(col), F.lit(","), F.lit("")))
    return F.when(is_signed_digits(cleaned), cleaned.try_cast("bigint"))


def parse_double(col: Column | str) -> Column:
    """Parse trimmed text as a double; NaN and infinity are accepted, a type suffix (``40.7d``) isn't."""
    text = strip_ws(col)
    return F.when(~text.rlike("[0-9.][dDfF]$"), text.try_cast("double"))


def is_finite(col: Column | str) -> Column:
    col = _c(col)
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def truncate_to_int(col: Column | str) -> Column:
    """Parse a number and truncate it toward zero; NULL when not a finite number."""
    value = strip_ctl(col).try_cast("double")
    return F.when(is_finite(value), value.try_cast("int"))


def parse_timestamp_ntz(col: Column | str, pattern: str) -> Column:
    """Parse text with a datetime pattern into ``timestamp_ntz``.

    Impossible dates (February 30) and text in another shape give NULL.  The
    text is read as UTC and counted from the epoch, so no hour is lost where
    the session's time zone skips one.
    """
    instant = F.try_to_timestamp(F.concat(_c(col), F.lit(" +0000")), F.lit(f"{pattern} Z"))
    since = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(instant).cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def parse_date(col: Column | str, pattern: str) -> Column:
    """Parse text with a date pattern into ``date``; NULL when not a real date."""
    return parse_timestamp_ntz(col, pattern).cast("date")


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name, such as ``Saturday``."""
    return F.date_format(_c(ts), "EEEE")


def zip_int(col: Column | str) -> Column:
    """Integer of the first five digits of a ZIP once non-digits are removed.

    ``10468.0``, ``10468-1234`` and ``NY 10468`` give 10468 and ``07030``
    gives 7030; text with fewer than five digits gives NULL.
    """
    digits = F.regexp_replace(_c(col), r"[^0-9]", "")
    return F.when(F.length(digits) >= 5, F.substring(digits, 1, 5).cast("int"))


def round_ratio(num: Column | str, den: Column | str, places: int, scale: int = 1) -> Column:
    """Round ``scale * num / den`` half away from zero to ``places`` decimals.

    The result comes from the exact rational value: both sides are decimals
    and the quotient is taken with an exact modulo, so binary rounding can
    never tip a half.  NULL when the denominator is zero or NULL.  ``num`` and
    ``den`` may carry up to six decimals.
    """
    factor = scale * 10 ** places
    n = _c(num).cast("decimal(38,6)")
    d = _c(den).cast("decimal(38,6)")
    top = F.abs(n) * F.lit(2 * factor) + F.abs(d)
    bottom = F.abs(d) * F.lit(2)
    quotient = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    return F.when(d != 0, (signed / F.lit(10 ** places)).cast("double"))
