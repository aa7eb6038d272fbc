"""Sixteen trips with known answers, from cleaning to the dashboard's cards."""

from __future__ import annotations

import pytest

from taxilake.operators import cleaning, kpis, quality, ranking, reports

SCHEMA = (
    "trip_id bigint, tpep_pickup_datetime string, tpep_dropoff_datetime string, passenger_count double, "
    "trip_distance double, PULocationID bigint, tip_amount double, total_amount double"
)
DAY = "2023-01-02"
# Made up for the test. Trips 1 to 7 are clean; each later one breaks one rule.
TRIPS = [
    (1, f"{DAY} 08:00:00", f"{DAY} 08:10:00", 1.0, 2.0, 10, 1.0, 12.0),
    (2, "2023-01-03 08:30:00", "2023-01-03 08:50:30", 1.0, 4.0, 10, None, 20.0),
    (3, f"{DAY} 23:50:00", "2023-01-03 00:20:00", 2.0, 9.0, 20, 5.0, 40.0),
    (4, f"{DAY} 23:00:00", f"{DAY} 23:06:00", 2.0, 1.0, 20, 0.0, -8.0),
    (5, "2008-12-31 05:00:00", "2008-12-31 05:15:00", 9.0, 3.0, None, None, None),
    (6, f"{DAY} 12:00:00.9", f"{DAY} 12:00:01.1", 3.0, 0.1, 30, 0.0, 3.0),
    (7, "2023-03-12 01:50:00", "2023-03-12 03:10:00", 4.0, 5.0, 40, 2.0, 25.0),
    (8, f"{DAY} 09:00:00", f"{DAY} 09:10:00", 0.0, 1.0, 10, 1.0, 9.0),
    (9, f"{DAY} 09:00:00", f"{DAY} 09:10:00", None, 1.0, 10, 1.0, 9.0),
    (10, f"{DAY} 09:00:00", f"{DAY} 09:10:00", 1.0, 0.0, 10, 1.0, 9.0),
    (11, f"{DAY} 09:00:00", f"{DAY} 09:10:00", 1.0, -1.0, 10, 1.0, 9.0),
    (12, f"{DAY} 09:00:00", f"{DAY} 09:10:00", 1.0, None, 10, 1.0, 9.0),
    (13, f"{DAY} 09:00:00.1", f"{DAY} 09:00:00.9", 1.0, 1.0, 10, 1.0, 9.0),
    (14, f"{DAY} 09:10:00", f"{DAY} 09:00:00", 1.0, 1.0, 10, 1.0, 9.0),
    (15, "junk", f"{DAY} 09:10:00", 1.0, 1.0, 10, 1.0, 9.0),
    (16, f"{DAY} 09:00:00", None, 1.0, 1.0, 10, 1.0, 9.0),
]


@pytest.fixture(scope="module")
def bronze(spark):
    return spark.createDataFrame(TRIPS, SCHEMA)


@pytest.fixture(scope="module")
def silver(bronze):
    return cleaning.clean_trips(bronze)


def rows(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_clean_trips_and_their_minutes(silver):
    minutes = {r.trip_id: r.duracion_minutos for r in silver.collect()}
    assert minutes == pytest.approx({1: 10, 2: 20.5, 3: 30, 4: 6, 5: 15, 6: 1 / 60, 7: 80})


def test_quality_of_the_delivery(bronze):
    found = quality.quality_summary(bronze).first()
    assert (found.raw_rows, found.clean_rows, found.discarded_rows) == (16, 7, 9)
    assert (found.discarded_pct, found.discarded_pct_text) == (56.25, "56.2")


def test_kpi_tables(silver):
    finance = {(1, 25.0, 2.0, 1), (5, None, None, 1), (8, 32.0, 1.0, 2), (12, 3.0, 0.0, 1), (23, 32.0, 2.5, 2)}
    operations = {(1.0, 15.25, 3.0, 2), (2.0, 18.0, 5.0, 2), (3.0, 0.02, 0.1, 1), (4.0, 80.0, 5.0, 1), (9.0, 15.0, 3.0, 1)}
    demand = {(10, 2), (20, 2), (30, 1), (40, 1), (None, 1)}
    together = kpis.kpi_tables(silver)
    assert rows(kpis.kpi_finance(silver)) == rows(together["kpi_financiero"]) == finance
    assert rows(kpis.kpi_operations(silver)) == rows(together["kpi_operativo"]) == operations
    assert rows(kpis.kpi_demand(silver)) == rows(together["kpi_demanda"]) == demand


def test_headline_cards(silver):
    tables = kpis.kpi_finance(silver), kpis.kpi_operations(silver), kpis.kpi_demand(silver)
    cards = {r.metric: (r.label, r.display) for r in reports.headline_metrics(*tables).collect()}
    assert cards == {
        "peak_revenue_hour": ("8h", "$32"),
        "peak_volume_hour": ("8h", "2"),
        "best_tip_hour": ("23h", "$2.50"),
        "longest_duration_group": ("4 pasajeros", "80.0 min"),
        "farthest_distance_group": ("2 pasajeros", "5.00 km"),
        "active_zones": (None, "5"),
        "total_trips": (None, "7"),
        "top_n_share": (None, "100.0%"),
    }
    assert ranking.demand_concentration(tables[2], 2).first().pct == pytest.approx(400 / 7)


def test_percentiles_are_durations_of_the_group(silver):
    assert rows(kpis.duration_percentiles(silver).where("passenger_count <= 2")) == {(1.0, 2, 10.0, 20.5), (2.0, 2, 6.0, 30.0)}


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_repeated_rows_are_counted_with_and_without_a_broadcast(spark, most):
    delivered = spark.createDataFrame([TRIPS[4]] * 3 + TRIPS[:2] + [TRIPS[0]], SCHEMA)
    found = quality.duplicate_trip_report(delivered, broadcast_max_rows=most)
    assert rows(found.select("trip_id", "copies")) == {(5, 3), (1, 2)}
