"""Lakes that grow by a delivery and go back to a former state, against KPIs computed afresh."""

import pytest
from compare import diff_rows

from taxilake import queries
from taxilake.operators import kpis
from taxilake.operators.cleaning import clean_trips
from taxilake.plans import lake_states
from taxilake.schemas import KPI_FOLDERS
from trip_rows import bronze, trip


def layers(spark, lake):
    return {layer: sorted(map(str, lake_states.read_layer(spark, lake, layer).collect())) for layer in ("silver", *KPI_FOLDERS)}


@pytest.fixture()
def months(spark):
    january = [trip(f"2023-01-0{d} 0{d}:00:00", f"2023-01-0{d} 0{d}:10:30", zone=z, total=d + 0.35, tip=0.1 * d) for d in range(1, 9) for z in (1, 2, None)]
    february = [trip("2023-02-01 03:00:00", "2023-02-01 03:07:00", passengers=p, zone=7, distance=2.25) for p in (1.0, 1.0, 4.0)]
    return bronze(spark, january), bronze(spark, february)


def test_added_delivery_gives_the_kpis_of_both(spark, data_root):
    folder = str(data_root / "sf0.001")
    both = clean_trips(queries.trips(spark, folder).unionByName(queries.next_trips(spark, folder)))
    got = queries.next_month_load(spark, folder).collect()
    for kpi, table in kpis.kpi_tables(both).items():
        names = table.columns
        found = [(r.key, *(r[c] for c in names[1:])) for r in got if r.kpi == kpi]
        want = [(None if r[0] is None else float(r[0]), *r[1:]) for r in table.collect()]
        assert diff_rows(found, want, rel=1e-9, abs_tol=0.0101) == []


def test_loads_that_change_nothing(spark, scratch_dir, months):
    lake, (first, second) = f"{scratch_dir}/lake", months
    junk = bronze(spark, [trip("N/A", "2023-02-01 03:07:00")])
    assert not lake_states.replace_all(junk, lake) and lake_states.stored_layers(spark, lake).count() == 0
    assert lake_states.replace_all(first, lake) and lake_states.add_delivery(second, lake)
    held = layers(spark, lake)
    assert not lake_states.add_delivery(second.orderBy("passenger_count", ascending=False), lake)
    assert not lake_states.add_delivery(junk, lake)
    assert not lake_states.replace_all(junk, lake)
    assert layers(spark, lake) == held and len(held["silver"]) == 27


def test_broken_off_load_leaves_the_lake_as_it_was(spark, scratch_dir, months, monkeypatch):
    lake, (first, second) = f"{scratch_dir}/lake", months
    lake_states.replace_all(first, lake)
    held = layers(spark, lake)

    def broken(*_):
        raise OSError("storage went away")

    for step in ("write_kpi_csv", "commit"):
        with monkeypatch.context() as patch:
            patch.setattr(lake_states, step, broken)
            with pytest.raises(OSError):
                lake_states.add_delivery(second, lake)
        assert layers(spark, lake) == held
    assert lake_states.add_delivery(second, lake)


def test_going_back(spark, scratch_dir, months):
    lake, (first, second) = f"{scratch_dir}/lake", months
    lake_states.replace_all(first, lake)
    former, held = lake_states.current_state(spark, lake), layers(spark, lake)
    lake_states.replace_all(second, lake)
    later = lake_states.current_state(spark, lake)
    assert layers(spark, lake) != held
    assert lake_states.go_back(spark, lake, former) and layers(spark, lake) == held
    assert not lake_states.go_back(spark, lake, former)
    # A part of the later state gets lost.
    part = next(p.path for p in lake_states._parts(spark, later) if p.layer == "kpi_demanda")
    (scratch_dir / "lake" / part).rename(scratch_dir / "lost")
    with pytest.raises(RuntimeError, match="no longer whole"):
        lake_states.go_back(spark, lake, later)
    assert layers(spark, lake) == held
    assert lake_states.go_back(spark, lake, None) and lake_states.stored_layers(spark, lake).count() == 0


def test_rollback_reports_the_same_trips_in_every_layer(spark, data_root):
    rows = queries.lake_rollback(spark, str(data_root / "sf0.001")).collect()
    trips = {stage: {r.trips for r in rows if r.stage == stage} for stage in (1, 2, 3)}
    assert len(rows) == 12 and all(len(t) == 1 for t in trips.values()) and trips[1] == trips[3] != trips[2]
