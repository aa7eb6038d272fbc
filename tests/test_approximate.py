"""Approximate aggregates stay within their stated error against exact answers computed in the test."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from taxilake import queries


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def clean_rows(request, spark, data_root):
    folder = str(data_root / request.param)
    rows = queries.silver_clean(spark, folder).select("passenger_count", "duracion_minutos", "PULocationID",
                                                      "DOLocationID", "tpep_pickup_datetime").collect()
    return folder, rows


def _key(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def test_duration_quantiles_within_rank_error(spark, clean_rows):
    folder, rows = clean_rows
    groups = defaultdict(list)
    for r in rows:
        groups[_key(r["passenger_count"])].append(r["duracion_minutos"])
    got = queries.approx_duration_quantiles(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[_key(r["passenger_count"])])
        n = len(values)
        assert r["trips"] == n
        slack = max(1, 0.01 * n)
        for q, col in ((0.5, "p50_min"), (0.9, "p90_min")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks, f"{col} is not a value of the group"
            assert min(abs(k - target) for k in ranks) <= slack


def test_route_count_close_to_exact(spark, clean_rows):
    folder, rows = clean_rows
    exact = len({(r["PULocationID"], r["DOLocationID"]) for r in rows
                 if r["PULocationID"] is not None and r["DOLocationID"] is not None})
    got = queries.approx_route_count(spark, folder).first()["routes"]
    assert abs(got - exact) <= max(2, 0.05 * exact)


def test_top_zones_bounds(spark, clean_rows):
    folder, rows = clean_rows
    total = len(rows)
    exact = Counter(r["PULocationID"] for r in rows if r["PULocationID"] is not None)
    got = {r["PULocationID"]: r["est_trips"] for r in queries.approx_top_zones(spark, folder).collect()}
    for zone, n in exact.items():
        if n >= 0.01 * total:
            assert zone in got
        if n < 0.005 * total:
            assert zone not in got
    for zone, est in got.items():
        assert abs(est - exact[zone]) <= 0.001 * total


def test_zones_per_hour_close_to_exact(spark, clean_rows):
    folder, rows = clean_rows
    exact = defaultdict(set)
    for r in rows:
        if r["PULocationID"] is not None:
            exact[r["tpep_pickup_datetime"].hour].add(r["PULocationID"])
    got = {r["hora"]: r["zones"] for r in queries.approx_zones_per_hour(spark, folder).collect()}
    for hour, zones in exact.items():
        assert abs(got[hour] - len(zones)) <= max(1, 0.05 * len(zones))
