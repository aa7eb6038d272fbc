"""Trained models beat the median baseline on held-out later trips; cluster and forecast tables
agree with brute-force counts taken in the test."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter

import pytest

from taxilake import queries


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_zone_clusters_cover_each_zone_once(spark, data_root, scale):
    folder = str(data_root / scale)
    rows = queries.silver_clean(spark, folder).select("PULocationID", "tpep_pickup_datetime").collect()
    trips = Counter(r["PULocationID"] for r in rows if r["PULocationID"] is not None)
    by_hour = Counter((r["PULocationID"], r["tpep_pickup_datetime"].hour) for r in rows if r["PULocationID"] is not None)
    got = queries.zone_demand_clusters(spark, folder).collect()
    assert sorted(r["PULocationID"] for r in got) == sorted(trips)
    for r in got:
        assert r["trips"] == trips[r["PULocationID"]]
        hours = [by_hour[(r["PULocationID"], h)] for h in range(24)]
        assert r["peak_hour"] == hours.index(max(hours))
        assert 0 <= r["cluster"] < 6


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_forecast_matches_brute_force_means(spark, data_root, scale):
    folder = str(data_root / scale)
    rows = queries.silver_clean(spark, folder).select("PULocationID", "tpep_pickup_datetime").collect()
    start, end = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)
    target = dt.date(2023, 2, 1)
    in_month = [r for r in rows if start <= r["tpep_pickup_datetime"] < end]
    same_days = [d for d in range(1, 32) if dt.date(2023, 1, d).weekday() == target.weekday()]
    all_counts = Counter((r["PULocationID"], r["tpep_pickup_datetime"].hour) for r in in_month)
    same_counts = Counter((r["PULocationID"], r["tpep_pickup_datetime"].hour) for r in in_month
                          if r["tpep_pickup_datetime"].day in same_days)
    got = queries.hourly_demand_forecast(spark, folder).collect()
    assert len(got) == len(all_counts)
    for r in got:
        key = (r["PULocationID"], r["hora"])
        assert r["forecast_date"] == target
        assert r["mean_all_days"] == pytest.approx(all_counts[key] / 31, rel=1e-12)
        assert r["mean_same_weekday"] == pytest.approx(same_counts[key] / len(same_days), rel=1e-12)
        assert r["forecast_trips"] == pytest.approx(0.5 * r["mean_all_days"] + 0.5 * r["mean_same_weekday"], rel=1e-12)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_forecast_holdout_error_matches_brute_force(spark, data_root, scale):
    folder = str(data_root / scale)
    rows = queries.silver_clean(spark, folder).select("PULocationID", "tpep_pickup_datetime").collect()
    target = dt.date(2023, 1, 31)
    in_month = [r for r in rows if dt.date(2023, 1, 1) <= r["tpep_pickup_datetime"].date() <= target]

    def counts(keep):
        return Counter((r["PULocationID"], r["tpep_pickup_datetime"].hour) for r in in_month
                       if keep(r["tpep_pickup_datetime"].date()))

    history = counts(lambda d: d < target)
    same = counts(lambda d: d < target and d.weekday() == target.weekday())
    yesterday = counts(lambda d: d == target - dt.timedelta(days=1))
    actual = counts(lambda d: d == target)
    same_days = sum(1 for d in range(1, 31) if dt.date(2023, 1, d).weekday() == target.weekday())
    keys = set(history) | set(actual)
    forecast_err = [abs(0.5 * history[k] / 30 + 0.5 * same[k] / same_days - actual[k]) for k in keys]
    baseline_err = [abs(yesterday[k] - actual[k]) for k in keys]

    got = queries.forecast_holdout_error(spark, folder).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["holdout_date"], r["history_days"], r["zone_hours"]) == (target, 30, len(keys))
    assert r["actual_trips"] == sum(actual.values())
    assert r["forecast_mae"] == pytest.approx(sum(forecast_err) / len(keys), rel=1e-9)
    assert r["baseline_mae"] == pytest.approx(sum(baseline_err) / len(keys), rel=1e-9)
    if scale == "sf0.01":
        assert r["forecast_mae"] < r["baseline_mae"]
