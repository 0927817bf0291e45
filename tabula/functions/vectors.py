"""Vectors stored as arrays: dense ``vals``, or sparse ``indices`` with ``vals`` and a ``size``.

A row forms a vector when it is dense with exactly ``size`` values, or sparse with as many indices
as values, every index in 0 .. size - 1 and none repeated. Everything is a higher-order array
function, so it runs inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_is_valid(size: Column, indices: Column, vals: Column) -> Column:
    """True when (size, indices, vals) describe a vector."""
    dense_ok = indices.isNull() & (F.size(vals) == size)
    sparse_ok = (
        indices.isNotNull()
        & (F.size(indices) == F.size(vals))
        & F.forall(indices, lambda i: i.isNotNull() & (i >= 0) & (i < size))
        & (F.size(F.array_distinct(indices)) == F.size(indices))
    )
    ok = size.isNotNull() & (size >= 0) & vals.isNotNull() & (dense_ok | sparse_ok)
    return F.coalesce(ok, F.lit(False))


def dense_vector(size: Column, indices: Column, vals: Column) -> Column:
    """Dense array of ``size`` doubles; NULL when the row does not form a vector."""
    valid = vector_is_valid(size, indices, vals)
    # Only valid sparse rows reach the map, so it never sees repeated or missing keys.
    sparse_ok = valid & indices.isNotNull()
    lookup = F.map_from_arrays(F.when(sparse_ok, indices), F.when(sparse_ok, vals))
    sparse = F.transform(
        F.sequence(F.lit(0), size - 1),
        lambda k: F.coalesce(F.element_at(lookup, k), F.lit(0.0)),
    )
    # An empty sparse vector has no positions to fill.
    sparse = F.when(size == 0, F.array().cast("array<double>")).otherwise(sparse)
    vec = F.when(indices.isNull(), vals.cast("array<double>")).otherwise(sparse)
    return F.when(valid, vec)


def add_arrays(a: Column, b: Column) -> Column:
    """Element-wise sum; NULL when either side is NULL or the lengths differ."""
    return F.when(
        a.isNotNull() & b.isNotNull() & (F.size(a) == F.size(b)), F.zip_with(a, b, lambda x, y: x + y)
    )
