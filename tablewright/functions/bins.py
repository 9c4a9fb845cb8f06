"""Binning expressions.

Three kinds of bin are used, and none is Spark's ``Bucketizer`` or
``width_bucket`` (both left-closed, and ``width_bucket`` puts the maximum in an
extra bin):

* labelled right-closed bins over explicit edges (``cut``), with the lowest
  edge and anything out of range mapped to null;
* ten equal-width right-closed bins whose first edge is lowered by 0.1% of the
  range (value counts of a numeric column);
* ten equal-width left-closed bins whose last bin is closed (histograms).

Edges are computed once as numbers and compared against, never divided into,
so every value lands in the bin whose printed edges contain it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def cut(c: Column, edges: Sequence[float], labels: Sequence[float]) -> Column:
    """Label of the right-closed bin ``(edges[i], edges[i+1]]`` holding ``c``.

    Values on or below the lowest edge, above the highest, null or NaN give null.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(float(lo))) & (c <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(float(label))) if expr is None else expr.when(cond, F.lit(float(label)))
    return F.when(~F.isnan(c), expr) if expr is not None else F.lit(None).cast("double")


def right_closed_edges(lo: float, hi: float, bins: int = 10) -> list[float]:
    """Edges of ``bins`` equal-width right-closed bins over ``[lo, hi]``.

    The first edge is lowered by 0.1% of the range so the minimum falls in the
    first bin. A constant column is widened by 0.1% of its magnitude each way,
    or by 0.001 when it is 0.
    """
    if hi == lo:
        pad = 0.001 * abs(lo) if lo != 0 else 0.001
        lo, hi = lo - pad, hi + pad
        step = (hi - lo) / bins
        edges = [lo + i * step for i in range(bins + 1)]
        edges[-1] = hi
        return edges
    step = (hi - lo) / bins
    edges = [lo + i * step for i in range(bins + 1)]
    edges[-1] = hi
    edges[0] = lo - 0.001 * (hi - lo)
    return edges


def left_closed_edges(lo: float, hi: float, bins: int = 10) -> list[float]:
    """Edges of ``bins`` equal-width left-closed bins, the last one closed.

    A constant column spans value - 0.5 to value + 0.5.
    """
    if hi == lo:
        lo, hi = lo - 0.5, hi + 0.5
    step = (hi - lo) / bins
    edges = [lo + i * step for i in range(bins + 1)]
    edges[-1] = hi
    return edges


def left_closed_bin(c: Column, edges: Sequence[float]) -> Column:
    """Index of the left-closed bin ``[e_i, e_i+1)`` holding ``c``; the last bin
    also holds its upper edge; null outside."""
    n = len(edges) - 1
    expr = None
    for i in range(n):
        upper = (c <= F.lit(edges[i + 1])) if i == n - 1 else (c < F.lit(edges[i + 1]))
        cond = (c >= F.lit(edges[i])) & upper
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr
