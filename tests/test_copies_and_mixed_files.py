"""Copying files in pieces, listing folders, trip files of different shape, and Gold tables that no longer match Silver."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from taxilake.plans import refresh
from taxilake.schemas import BRONZE_TRIP_SCHEMA
from taxilake.sources import landing
from taxilake.sources.bronze import read_mixed_trips
from trip_rows import bronze, trip

REQUESTS = "request_id long, source_uri string, file_name string, expected_bytes long"


def test_files_are_copied_in_pieces_and_failures_leave_nothing(spark, scratch_dir):
    source = scratch_dir / "source"
    source.mkdir()
    contents = {"large": b"0123456789" * 2_000_000, "empty": b"", "small": b"x"}
    for name, content in contents.items():
        (source / name).write_bytes(content)
    (source / "folder").mkdir()
    asked = [
        (1, "large", "l.bin", 20_000_000), (2, "small", "same", 5), (3, "empty", "e", 0), (4, "gone", "g", 1), (5, "folder", "f", 1),
        (6, "small", "a/b", 1), (7, "large", "same", None), (8, None, "n", None), (9, "small", None, None),
    ]
    requests = spark.createDataFrame([(i, s and f"file://{source}/{s}", n, e) for i, s, n, e in asked], REQUESTS)
    for run in range(2):
        found = {r.request_id: tuple(r)[1:] for r in landing.copy_files(requests, f"{scratch_dir}/bronze", f"{scratch_dir}/receipts-{run}").collect()}
        digest = {name: hashlib.sha256(content).hexdigest() for name, content in contents.items()}
        assert found == {
            1: (20_000_000, 20_000_000, digest["large"], "ok"), 2: (5, 1, digest["small"], "mismatch"), 3: (0, 0, digest["empty"], "unknown"),
            7: (None, 20_000_000, digest["large"], "unknown"),
            **{i: (e, None, None, "failed") for i, _, _, e in asked if i in (4, 5, 6, 8, 9)},
        }
        stored = {p.name: p.read_bytes() for p in (scratch_dir / "bronze").iterdir()}
        assert stored == {"l.bin": contents["large"], "same": contents["large"], "e": b""}


def test_a_source_that_breaks_off_leaves_the_earlier_file(scratch_dir, monkeypatch):
    from pyarrow.fs import LocalFileSystem

    (scratch_dir / "file").write_bytes(b"earlier")
    (scratch_dir / "source").write_bytes(b"new")

    class Broken:
        def __enter__(self):
            return self

        def __exit__(self, *_):
            pass

        def read(self, _):
            raise OSError("connection lost")

    class Storage:
        def open_input_stream(self, *_, **__):
            return Broken()

    monkeypatch.setattr(landing, "open_storage", lambda uri: (Storage(), uri))
    assert landing._copy("source", LocalFileSystem(), f"{scratch_dir}/file") is None
    assert {p.name: p.read_bytes() for p in scratch_dir.iterdir()} == {"file": b"earlier", "source": b"new"}


def test_files_in_subfolders_are_listed(spark, scratch_dir, monkeypatch):
    for name in ("a", "x/b", "x/y/c", "x/y/.c.crc", "x/_SUCCESS", ".d.crc", "z/.e"):
        (scratch_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (scratch_dir / name).write_bytes(b"12")
    found = {tuple(r) for r in landing.list_files(spark, str(scratch_dir), "raw").collect()}
    assert found == {(f"raw/{name}", 2) for name in ("a", "x/b", "x/y/c", ".d.crc", "z/.e")}
    assert landing.list_files(spark, f"{scratch_dir}/none", "raw").count() == 0


def test_files_of_different_shape_make_one_table(spark, scratch_dir):
    rows = [trip("2023-01-10 10:00:00", "2023-01-10 10:12:00", zone=4), trip("no time", None, zone=None)]
    usual = bronze(spark, rows)
    typed = usual.withColumn("tpep_pickup_datetime", F.lit("2023-01-10 10:00:00").cast("timestamp_ntz")).withColumn("PULocationID", F.lit(3).cast("int"))
    shapes = {
        "usual": usual,
        "again": usual,
        "typed": typed.withColumn("new column", F.lit(1)).withColumnRenamed("airport_fee", "AIRPORT_FEE").withColumn("VendorID", F.lit("x")),
        "short": usual.select(*reversed(usual.columns)).drop("extra", "VendorID"),
    }
    for name, table in shapes.items():
        table.coalesce(1).write.parquet(f"{scratch_dir}/{name}")
    files = [f"{scratch_dir}/{name}" for name in shapes]
    found = read_mixed_trips(spark, files)
    assert found.columns == BRONZE_TRIP_SCHEMA.names and found.count() == 8
    assert found.where("PULocationID = 3").count() == 2
    assert found.where("VendorID IS NULL").count() == 4 and found.where("airport_fee = 0").count() == 8 and found.where("extra IS NULL").count() == 2
    assert found.where("tpep_pickup_datetime = '2023-01-10 10:00:00'").count() == 5
    assert found.exceptAll(read_mixed_trips(spark, files[::-1])).count() == 0

    usual.drop("tip_amount").write.parquet(f"{scratch_dir}/no tip")
    usual.withColumn("total_amount", F.lit("much")).write.parquet(f"{scratch_dir}/text")
    for bad in ("no tip", "text"):
        with pytest.raises(ValueError, match=bad):
            refresh.silver_refresh(read_mixed_trips(spark, [*files, f"{scratch_dir}/{bad}"]), f"{scratch_dir}/silver")
    assert not (scratch_dir / "silver").exists()


def test_gold_is_stale_if_keys_differ_although_sums_agree(spark, scratch_dir):
    def trips(zones, passengers):
        return bronze(spark, [trip(f"2023-01-10 1{i}:00:00", "2023-01-10 20:00:00", zone=z, passengers=p) for i, (z, p) in enumerate(zip(zones, passengers))])

    root = str(scratch_dir)
    stale = lambda: {r.kpi: (r.gold_trips, r.silver_trips, r.current) for r in refresh.gold_staleness(spark, root).collect()}
    names = ("kpi_financiero", "kpi_operativo", "kpi_demanda")
    assert stale() == {name: (None, None, False) for name in names}
    refresh.lakehouse_refresh(spark, trips([4, None, 4], [float("nan"), 1.0, 2.0]), root)
    assert stale() == {name: (3, 3, True) for name in names}
    refresh.silver_refresh(trips([4, None, None], [float("nan"), 1.0, 1.0]), f"{root}/silver/taxis_limpio")
    assert stale() == {"kpi_financiero": (3, 3, True), "kpi_operativo": (3, 3, False), "kpi_demanda": (3, 3, False)}
