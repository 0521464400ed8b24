"""Typing bookings landed as text lines (agency CSV exports).

Every field arrives as text. A line is typed with the contract's rules (see
``hangar.functions.text``); a line with any null, empty or ill-fitting field is
quarantined with the names of the failing fields. Files sent again under a
``-resend.csv`` name repeat an earlier file and are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.functions import text as tx

RESEND_SUFFIX = "-resend.csv"


def _parser(declared: str, max_length: int | None) -> callable:
    if declared == "bigint":
        return tx.parse_bigint
    if declared == "int":
        return tx.parse_int
    if declared == "date":
        return tx.parse_date
    if declared.startswith("decimal"):
        return tx.parse_decimal

    def text(c) -> Column:
        col = F.col(c)
        ok = (F.length(col) > 0) & (tx.fits_length(c, max_length) if max_length else F.lit(True))
        return F.when(ok, col)
    return text


def type_lines(lines: DataFrame, fields: Sequence[tuple[str, str, int | None]],
               ids: Sequence[str] = ("source_file", "line_number")) -> DataFrame:
    """Typed fields plus ``failed_fields`` (sorted names; empty for a valid line)."""
    typed = [_parser(t, n)(c).cast(t).alias(c) for c, t, n in fields]
    failed = F.array_compact(F.array(*[F.when(_parser(t, n)(c).isNull(), F.lit(c)) for c, t, n in fields]))
    return lines.select(*ids, *typed, F.array_sort(failed).alias("failed_fields"))


def skip_resends(lines: DataFrame, file_col: str = "source_file") -> DataFrame:
    return lines.where(~F.col(file_col).endswith(RESEND_SUFFIX))
