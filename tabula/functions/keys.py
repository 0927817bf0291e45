"""Repeatable random keys for splitting and shuffling rows.

A row's key is derived from its identity, never from ``rand()``: the first eight hex digits of
``md5('<seed>:<part1>:<part2>...')`` read as an unsigned 32-bit integer and divided by 2^32.
The value is uniform in [0, 1), the same on any cluster, partitioning or row order, and the
same in any engine that has MD5 (so a SQL oracle can recompute it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _as_col(part: str | Column) -> Column:
    return F.col(part) if isinstance(part, str) else part


def hash_unit(*parts: str | Column, seed: int = 42) -> Column:
    """Uniform value in [0, 1) from ``md5('<seed>:' || parts joined by ':')``."""
    key = F.concat_ws(":", F.lit(str(seed)), *[_as_col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def side_by_weights(
    u: Column, weights: Sequence[float] = (0.8, 0.2), names: Sequence[str] = ("train", "test")
) -> Column:
    """Cut [0, 1) into consecutive ranges proportional to ``weights`` and name the range of ``u``."""
    if len(weights) != len(names) or not weights:
        raise ValueError("weights and names must have the same, non-zero length")
    if any(w < 0 for w in weights):
        raise ValueError("weights must not be negative")
    total = float(sum(weights))
    expr = None
    acc = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = F.when(u < acc, F.lit(name)) if expr is None else expr.when(u < acc, F.lit(name))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def fold_of(u: Column, folds: int) -> Column:
    """Fold number ``floor(folds * u)`` in 0 .. folds - 1."""
    return F.floor(u * F.lit(folds)).cast("int")
