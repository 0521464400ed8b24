"""Column expressions shared by the operators. All are built-in Spark functions."""

from hangar.functions.dates import date_key, month_name, month_start, epoch_seconds, seconds_into_day
from hangar.functions.ranges import range_id, range_bounds
from hangar.functions.text import (
    fits_bigint, fits_int, fits_date, fits_decimal, fits_length, parse_bigint, parse_int, parse_date,
    parse_decimal,
)

__all__ = [
    "date_key", "month_name", "month_start", "epoch_seconds", "seconds_into_day", "range_id", "range_bounds",
    "fits_bigint", "fits_int", "fits_date", "fits_decimal", "fits_length", "parse_bigint", "parse_int",
    "parse_date", "parse_decimal",
]
