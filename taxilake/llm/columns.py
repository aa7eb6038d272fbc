"""Column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, even where ``use`` needs it for every element of an array."""
    return F.get(F.transform(F.array(value), lambda held: use(held)), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array, ``combine`` over all values up to it: running sums, for example.

    Each pass combines values twice as far apart as the one before, so even
    an array of a million values takes about twenty passes. A fold that grows
    its result would copy it at every step.
    """

    def doubled(held: Column, apart: Column) -> Column:
        return F.transform(held, lambda value, at: F.when(at < apart, value).otherwise(combine(value, F.get(held, at - apart))))

    def over(items: Column) -> Column:
        distances = F.filter(F.lit([1 << i for i in range(31)]), lambda apart: apart < F.size(items))
        return F.aggregate(distances, items, doubled)

    return let(values, over)
