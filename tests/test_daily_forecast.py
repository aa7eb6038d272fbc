"""Daily forecasts against counts and means taken in the test."""

import datetime as dt
import math
from collections import Counter

import pytest

from taxilake import queries
from taxilake.operators.cleaning import clean_trips
from taxilake.plans.daily_forecast import run_days
from trip_rows import bronze, trip

def poisson_median(mean):
    """The least number that a Poisson variable exceeds in at most half of all cases."""
    number, chance = 0, math.exp(-mean)
    total = chance
    while total < 0.5:
        number += 1
        chance *= mean / number
        total += chance
    return number


DAYS = [dt.date(2023, 2, d) for d in range(1, 8)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_day_is_forecast_from_the_days_before(spark, data_root, scale):
    folder = str(data_root / scale)
    both = queries.silver(spark, folder).unionByName(clean_trips(queries.next_trips(spark, folder)))
    rows = [r for r in both.select("PULocationID", "tpep_pickup_datetime").collect() if r[0] is not None]
    zones, counts = {r[0] for r in rows}, Counter((r[0], r[1].hour, r[1].date()) for r in rows)
    got = {r.day: r for r in queries.daily_forecast_run(spark, folder).collect()}
    assert sorted(got) == DAYS
    for day in DAYS:
        past = [day - dt.timedelta(days=i) for i in range(1, 29)]
        known = [d for d in past if any(e[2] <= d for e in counts if e[2] >= past[-1])]
        errors, repeated, trips = 0.0, 0, 0
        for zone in zones:
            for hour in range(24):
                real = counts[zone, hour, day]
                overall = sum(counts[zone, hour, d] for d in known) / max(len(known), 1)
                weeks = len(known) // 7
                weekly = sum(counts[zone, hour, d] for d in known[6::7]) / weeks if weeks else overall
                errors += abs(poisson_median((overall + weekly) / 2) - real)
                repeated += abs(counts[zone, hour, past[0]] - real)
                trips += real
        assert got[day].trips == trips
        assert got[day].mae_forecast == pytest.approx(errors / len(zones) / 24, rel=1e-9)
        assert got[day].mae_baseline == pytest.approx(repeated / len(zones) / 24, rel=1e-9)
    if scale == "sf0.01":
        assert sum(r.mae_forecast for r in got.values()) <= 0.9 * sum(r.mae_baseline for r in got.values())


def test_without_trips_or_history(spark, scratch_dir):
    none = clean_trips(bronze(spark, [trip("2023-02-01 03:00:00", "2023-02-01 03:07:00", zone=None)]))
    assert run_days(none, f"{scratch_dir}/none", DAYS[0], DAYS[1]).count() == 0
    new = clean_trips(bronze(spark, [trip("2023-02-02 03:00:00", "2023-02-02 03:07:00", zone=7)]))
    found = run_days(new, f"{scratch_dir}/new", DAYS[0], DAYS[2]).orderBy("day").collect()
    assert [(r.trips, r.mae_forecast, r.mae_baseline) for r in found] == [(0, 0, 0), (1, 1 / 24, 1 / 24), (0, 1 / 24, 1 / 24)]
