"""Range partitioning by a sorted list of boundaries (``RANGE RIGHT`` semantics).

``range_id = 1 + number of boundaries <= key``: a key equal to a boundary falls in
the higher range, and the first and last ranges are open-ended.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def range_id(key, boundaries: list[int]) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    expr = F.lit(1)
    for b in boundaries:
        expr = expr + (k >= F.lit(b)).cast("int")
    return expr.cast("int")


def range_bounds(boundaries: list[int]) -> list[tuple[int, int | None, int | None]]:
    """(range_id, inclusive lower bound, exclusive upper bound) of every range."""
    bs = sorted(boundaries)
    out = []
    for i in range(len(bs) + 1):
        lo = bs[i - 1] if i > 0 else None
        hi = bs[i] if i < len(bs) else None
        out.append((i + 1, lo, hi))
    return out


def ranges_overlapping(boundaries: list[int], lo: int, hi: int) -> list[int]:
    """Range ids whose key interval overlaps the closed interval [lo, hi]."""
    ids = []
    for rid, rlo, rhi in range_bounds(boundaries):
        if (rhi is None or lo < rhi) and (rlo is None or hi >= rlo):
            ids.append(rid)
    return ids
