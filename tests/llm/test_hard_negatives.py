"""Hard negatives against the ranking of all rows for each anchor."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxilake.llm import hard_negatives
from taxilake.llm.hard_negatives import mine_hard_negatives

SCHEMA = "id long, vector array<float>, label int, number int, score string"


def slow_negatives(rows):
    good = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for at, (anchor, a, label) in enumerate(good):
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other == label) for place, (i, v, other) in enumerate(good) if place != at)
        for minus, positive, _ in [s for s in scored if s[2]][:5]:
            near = [s for s in scored if not s[2] and 30 * -minus <= 100 * -s[0] <= 90 * -minus][:10]
            found += [(anchor, positive, rank, i, -minus, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(found)


def vectors(rng, count, scale=1.0):
    rows = [(i, [rng.gauss(0, 0.3) * scale for _ in range(8)], rng.choice([0, 0, 0, 1, 2])) for i in range(-20, count)]
    rows += [(count + i, rows[30][1], i % 3) for i in range(60)]  # copies of an anchor
    rows += [(1000, None, 1), (1010, [0.5] * 8, None), (1020, [None] + [0.5] * 7, 1), (1030, [float("nan")] * 8, 0), (1040, [float("inf")] * 8, 0)]
    return rows + [(1050, [0.0] * 8, 1), (1060, [0.25, -0.5], 2), (1070, [], 7)]


@pytest.mark.parametrize("scale, part", [(1.0, 32_768), (1.0, 20), (3e4, 50), (1e9, 50)])
def test_negatives_match_ranking_of_all_rows(spark, monkeypatch, scale, part):
    monkeypatch.setattr(hard_negatives, "PART_ROWS", part)
    rows = [(i, v and [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in vectors(random.Random(6), 300, scale)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(4)
    found = mine_hard_negatives(table, F.col("id") % 10 == 0)
    limit = 2**63 - 1
    expected = [(*r[:4], *(min(limit, max(-limit - 1, s)) for s in r[4:])) for r in slow_negatives(rows)]
    assert sorted(tuple(r) for r in found.collect()) == expected and len(expected) > 500


def test_no_rows_and_no_anchors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none, F.col("id") == 1).count() == 0
    some = spark.createDataFrame([(1, [1.0], 1, 1, "x"), (1, [1.0], 1, 1, "x"), (None, [1.0], 2, 1, "x"), (3, [0.5], 2, 1, "x")], SCHEMA)
    assert mine_hard_negatives(some, F.col("id") == 9).count() == 0
    both = mine_hard_negatives(some, F.col("id") == 1).collect()
    assert [tuple(r) for r in both] == [(1, 1, 1, 3, 65536, 32768)] * 2


def test_reading_stops_before_the_ends_of_the_lists():
    matrix = np.zeros((1000, 2), np.float32)
    matrix[:, 0] = np.arange(1000)
    lists = hard_negatives.SortedLists(matrix)
    rows, scores = lists.search(np.array([1, 0], np.float32), np.ones(1000, bool), [(float("-inf"), float("inf"))], 3)
    assert sorted(scores)[-3:] == [997, 998, 999] and len(rows) < 100
