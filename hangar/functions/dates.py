"""Date expressions: yyyymmdd keys, English month names, UTC clock arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January first, as the date dimension stores them.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
               "October", "November", "December"]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d) -> Column:
    """yyyymmdd integer key of a date: year * 10000 + month * 100 + day."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(k) -> Column:
    """The date named by a yyyymmdd key."""
    k = _c(k)
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), k % 100)


def month_name(d) -> Column:
    """Full English month name, independent of the session locale."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.element_at(names, F.month(_c(d)))


def month_start(d) -> Column:
    """First day of the date's month."""
    return F.trunc(_c(d), "month")


def epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01T00:00:00Z of a timestamp, whatever the session time zone."""
    return F.unix_seconds(_c(ts))


def seconds_into_day(ts, day) -> Column:
    """Seconds (with microsecond fraction) from UTC midnight of ``day`` to the instant ``ts``."""
    micros = F.unix_micros(_c(ts)) - F.unix_date(_c(day)).cast("long") * 86_400_000_000
    return micros.cast("decimal(20,6)") / 1_000_000
