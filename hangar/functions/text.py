"""Typing rules for fields landed as text (CSV exports).

Numbers and dates ignore leading and trailing spaces; an empty string fits no
number or date. Each ``fits_*`` is true, false or null (null input), and each
``parse_*`` gives the typed value or null when the text does not fit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^-?[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# decimal(18,2): at most 16 digits before the point, one or two after it.
DECIMAL_PATTERN = r"^-?[0-9]{1,16}(\.[0-9]{1,2})?$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_bigint(c) -> Column:
    t = F.trim(_c(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_int(c) -> Column:
    t = F.trim(_c(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_date(c) -> Column:
    t = F.trim(_c(c))
    # try_to_date gives null for impossible calendar dates such as 2024-02-30.
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def parse_decimal(c, precision: int = 18, scale: int = 2) -> Column:
    t = F.trim(_c(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def _fits(c, parsed: Column) -> Column:
    return F.when(_c(c).isNull(), F.lit(None).cast("boolean")).otherwise(parsed.isNotNull())


def fits_bigint(c) -> Column:
    return _fits(c, parse_bigint(c))


def fits_int(c) -> Column:
    return _fits(c, parse_int(c))


def fits_date(c) -> Column:
    return _fits(c, parse_date(c))


def fits_decimal(c) -> Column:
    return _fits(c, parse_decimal(c))


def fits_length(c, n: int) -> Column:
    """Text of at most ``n`` characters once trailing spaces are removed."""
    return F.length(F.rtrim(_c(c))) <= n
