"""Breakpoint arithmetic for portfolio sorts.

A sort computes quantile edges per period (an array, ascending), then places
each value by counting the interior edges it has passed.  Counting edges
keeps the assignment a pure column expression, so it runs right after a
broadcast join of the per-period edges with no further shuffle.

The expressions are written as SQL text over column names: one parsed
expression per call keeps plan construction cheap even for sweeps that
build dozens of assignments.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def interior_edges_sql(edges: str, drop_repeats: bool = True) -> str:
    e = f"array_distinct({_q(edges)})" if drop_repeats else _q(edges)
    return f"filter({e}, (edge_, i_) -> i_ > 0 AND i_ < size({e}) - 1)"


def interior_edges(edges: str, drop_repeats: bool = True) -> Column:
    """Edges without the two outer ones (which act as minus and plus infinity).

    With ``drop_repeats`` repeated edges are removed first, as when tied
    breakpoints collapse two portfolios into one.
    """
    return F.expr(interior_edges_sql(edges, drop_repeats))


def bucket(value: str, edges: str, closed: str = "left") -> Column:
    """1 + number of edges passed; null for a null value or missing edges.

    ``closed='left'``: a value equal to an edge goes up (edge <= value).
    ``closed='right'``: a value equal to an edge stays down (edge < value).
    """
    op = {"left": "<=", "right": "<"}.get(closed)
    if op is None:
        raise ValueError("closed must be 'left' or 'right'")
    v, e = _q(value), _q(edges)
    return F.expr(f"CASE WHEN {v} IS NOT NULL AND {e} IS NOT NULL "
                  f"THEN CAST(size(filter({e}, edge_ -> edge_ {op} {v})) + 1 AS INT) END")


def pick_edges(edges: str, positions: list[int]) -> Column:
    """The elements of an edge array at 0-based ``positions``."""
    idx = ", ".join(str(i + 1) for i in positions)
    return F.expr(f"transform(array({idx}), i -> element_at({_q(edges)}, i))")


def probabilities(n: int) -> list[float]:
    """k / n for k = 0..n: the edge probabilities of an n-portfolio sort."""
    return [k / n for k in range(n + 1)]
