"""The exact rounded mean against Python's exact fractions, and its fallback to a plain average."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest

from taxilake.functions.numbers import rounded_mean


def _half_away(value: Fraction) -> float:
    cents = math.floor(abs(value) * 100 + Fraction(1, 2))
    return math.copysign(cents, value) / 100 if value else 0.0


def test_ties_and_signs_round_half_away_from_zero(spark):
    # Made-up groups: exact half-cent means, negative means, a near tie, a null, one row.
    groups = {
        "tie_up": [1.98, 1.99],
        "tie_three": [1.98, 1.99, 1.985 * 3 - 3.97],
        "negative_tie": [-1.98, -1.99],
        "near_tie": [1.98, 1.98, 1.99],
        "with_null": [2.5, None, 3.25],
        "single": [0.005],
        "zero": [0.0, 0.0],
        "many": [0.01 * i for i in range(1, 2001)],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(rounded_mean("v", 100).alias("m")).collect()}
    for g, vs in groups.items():
        exact = [Fraction(v).limit_denominator(1000) for v in vs if v is not None]
        assert got[g] == _half_away(sum(exact) / len(exact)), g


def test_whole_seconds_grid(spark):
    # 7 and 8 seconds: mean 0.125 minutes exactly, which rounds up to 0.13.
    df = spark.createDataFrame([(7 / 60,), (8 / 60,)], "v double")
    assert df.agg(rounded_mean("v", 60).alias("m")).first()["m"] == 0.13


@pytest.mark.parametrize("values, expected", [
    ([1.0, float("nan")], "nan"),
    ([1.0, float("inf")], math.inf),
    ([1.001, 2.0], round((1.001 + 2.0) / 2, 2)),
    ([None, None], None),
])
def test_off_grid_and_special_values_fall_back_to_avg(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.agg(rounded_mean("v", 100).alias("m")).first()["m"]
    if expected == "nan":
        assert math.isnan(got)
    else:
        assert got == expected


def test_empty_input(spark):
    df = spark.createDataFrame([], "v double")
    assert df.agg(rounded_mean("v", 100).alias("m")).first()["m"] is None
