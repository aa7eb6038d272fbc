"""Streamed tables over several batches without success markers, landing of awkward names, exact revenue, time zones."""

from datetime import datetime

from pyspark.sql import functions as F

from taxilake.operators.cleaning import clean_trips
from taxilake.operators.kpis import kpi_finance
from taxilake.schemas import BRONZE_TRIP_SCHEMA
from taxilake.sources import landing


def test_landing_twice_with_awkward_names(spark, scratch_dir):
    names = ["_a.parquet", ".b", "c\\d.txt", "é .gz", "x/y", "_a.parquet", "gone"]
    rows = [(i, "file:///s", n, 1, datetime(2023, 1, 1 + i), 404 if n == "gone" else 200, None, b"" if n == ".b" else bytes([i])) for i, n in enumerate(names)]
    manifest = spark.createDataFrame(rows, "request_id long, source_uri string, file_name string, expected_bytes long, requested_at timestamp, http_status int, declared_bytes long, body binary")
    for _ in range(2):
        held = landing.land(spark, manifest, f"{scratch_dir}/bronze", f"{scratch_dir}/receipts").collect()
        assert {(r.file_name, r.request_id) for r in held} == {("_a.parquet", 5), (".b", 1), ("c\\d.txt", 2), ("é .gz", 3)}
        listed = {tuple(r) for r in landing.list_files(spark, f"{scratch_dir}/bronze", "bronze").collect()}
        assert listed == {(f"bronze/{r.file_name}", r.stored_bytes) for r in held}
        receipts = spark.read.parquet(f"{scratch_dir}/receipts/requests").collect()
        assert {r.request_id: r.status == "failed" for r in receipts} == {i: n in ("x/y", "gone") for i, n in enumerate(names)}


def test_revenue_is_exact_and_hours_ignore_the_session_zone(spark):
    assert "total_amount" in BRONZE_TRIP_SCHEMA.fieldNames()
    trips = spark.range(3_000_000).select(
        F.timestamp_seconds(F.lit(1_672_567_200)).alias("tpep_pickup_datetime"),  # 10:00 UTC
        F.lit(0.0).alias("tip_amount"), F.when(F.col("id") % 3 == 0, 0.07).otherwise(1234567.89).alias("total_amount"),
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = kpi_finance(trips).first()
            assert (row.hora, row.ingreso_total) == (10, (7 * 10**6 + 123456789 * 2 * 10**6) / 100)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
