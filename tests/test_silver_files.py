"""Replacing stored trips: reloads, merged files, and jobs that break off before their list is valid."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from taxilake.operators.cleaning import clean_trips
from taxilake.sources import silver_files
from trip_rows import bronze, trip


def made_up(day, zones, vendor=1):
    """Made-up trips of one day, one of them twice and one that cleaning drops."""
    rows = [trip(f"2023-01-{day:02} 10:00:{i:02}", f"2023-01-{day:02} 11:00:00", zone=z, vendor=vendor) for i, z in enumerate(zones)]
    return [*rows, rows[0], trip("", "", zone=9)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def clean(spark, files):
    tables = [clean_trips(bronze(spark, trips)).withColumn("source_file", F.lit(name)) for name, trips in files.items()]
    return rows(tables[0] if len(tables) == 1 else tables[0].unionByName(tables[1]))


def paths(spark, table, zone):
    return {r.path for r in silver_files.listed_files(spark, table).where(F.col("PULocationID").eqNullSafe(F.lit(zone))).collect()}


def test_a_reload_replaces_one_files_trips_and_leaves_other_zones_alone(spark, scratch_dir):
    table = str(scratch_dir / "silver")
    files = {"a": made_up(1, [4, 5, None]), "b": made_up(2, [5, 6])}
    for name, trips in files.items():
        assert silver_files.load_file(bronze(spark, trips), table, name)
    assert silver_files.compact(spark, table) == 1  # only zone 5 had two files
    assert rows(silver_files.read_trips(spark, table)) == clean(spark, files)
    untouched, shared = paths(spark, table, 6), paths(spark, table, 5)

    files["a"] = made_up(3, [5, None])
    for _ in range(2):  # the second time changes nothing
        assert silver_files.load_file(bronze(spark, files["a"]), table, "a")
        assert rows(silver_files.read_trips(spark, table)) == clean(spark, files)
    assert paths(spark, table, 6) == untouched and not paths(spark, table, 5) & shared
    assert not paths(spark, table, 4)
    assert {r.PULocationID for r in silver_files.read_trips(spark, table, zones=[5, 7]).collect()} == {5}

    assert not silver_files.load_file(bronze(spark, [trip("", "")]), table, "a")
    assert rows(silver_files.read_trips(spark, table)) == clean(spark, files)


@pytest.mark.parametrize("step", ["_store", "commit"])
def test_a_job_that_breaks_off_leaves_silver_as_it_was(spark, scratch_dir, monkeypatch, step):
    table = str(scratch_dir / "silver")
    files = {"a": made_up(1, [4, 5]), "b": made_up(2, [5, 4])}
    for name, trips in files.items():
        silver_files.load_file(bronze(spark, trips), table, name)
    finished = getattr(silver_files, step)

    def broken(*args):
        if step == "_store":  # everything is written, and then the machine is lost
            finished(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(silver_files, step, broken)
    for job in (lambda: silver_files.compact(spark, table), lambda: silver_files.load_file(bronze(spark, made_up(3, [5])), table, "a")):
        with pytest.raises(KeyboardInterrupt):
            job()
        assert rows(silver_files.read_trips(spark, table)) == clean(spark, files)
    monkeypatch.undo()

    assert silver_files.unlisted_files(spark, table).count() > 0
    assert silver_files.compact(spark, table) == 2
    assert silver_files.compact(spark, table) == 0
    assert rows(silver_files.read_trips(spark, table)) == clean(spark, files)
    assert rows(silver_files.zone_folders(spark, table)) == [(4, 3, 1), (5, 3, 1)]


def test_large_zones_keep_several_files_and_a_loss_stops_the_merging(spark, scratch_dir, monkeypatch):
    table = str(scratch_dir / "silver")
    for day in range(1, 5):
        silver_files.load_file(bronze(spark, made_up(day, [4] * 40 + [None])), table, f"day {day}")
    before = rows(silver_files.read_trips(spark, table))
    store = silver_files._store
    monkeypatch.setattr(silver_files, "_store", lambda trips, table: store(trips.where("tpep_pickup_datetime < '2023-01-04'"), table))
    with pytest.raises(RuntimeError):
        silver_files.compact(spark, table)
    monkeypatch.undo()
    size = silver_files.listed_files(spark, table).where("PULocationID = 4").agg(F.sum("bytes")).first()[0]
    silver_files.compact(spark, table, file_bytes=size // 2 + 1)
    found = {r.PULocationID: r.files for r in silver_files.zone_folders(spark, table).collect()}
    assert found[None] == 1 and 1 <= found[4] <= 2
    assert rows(silver_files.read_trips(spark, table)) == before


def test_no_task_merges_more_than_one_file(spark, scratch_dir):
    table = str(scratch_dir / "silver")
    zones = [None, *range(1, 12)]
    for day in (1, 2):
        silver_files.load_file(bronze(spark, made_up(day, zones)), table, f"day {day}")
    assert silver_files.compact(spark, table) == len(zones)
    merged = [r.path for r in silver_files.listed_files(spark, table).select("path").distinct().collect()]
    tasks = {re.search(r"part-(\d+)", path)[1] for path in merged}
    assert len(merged) == len(tasks) == len(zones)


def test_a_second_writer_fails(spark, scratch_dir, monkeypatch):
    table = str(scratch_dir / "silver")
    silver_files.load_file(bronze(spark, made_up(1, [4])), table, "a")
    store = silver_files._store

    def slow(trips, table):
        monkeypatch.undo()
        silver_files.load_file(bronze(spark, made_up(2, [4])), table, "b")
        return store(trips, table)

    monkeypatch.setattr(silver_files, "_store", slow)
    with pytest.raises(RuntimeError):
        silver_files.load_file(bronze(spark, made_up(3, [4])), table, "c")
    assert {r.source_file for r in silver_files.read_trips(spark, table).collect()} == {"a", "b"}
