"""Column expressions over ``array<double>`` vectors, evaluated on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def squared_norm(a: Column) -> Column:
    """Sum of squares of an array."""
    return dot(a, a)


def uniform_hash(*parts: Column) -> Column:
    """A deterministic pseudo-random number in [0, 1) from its arguments.

    Recomputing a lost task draws the same numbers, so sampled results do
    not change when executors fail.
    """
    h = F.xxhash64(*parts)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))
