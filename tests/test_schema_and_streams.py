"""Bronze schema check and its stop-before-write, and the watermark stream dropping late records."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from taxilake import queries
from taxilake.plans.refresh import StageError, silver_refresh
from taxilake.sources.bronze import bronze_schema_check
from trip_rows import bronze, trip


def test_generated_tables_pass_schema_check(spark, data_root):
    rows = queries.bronze_schema_check(spark, str(data_root / "sf0.001")).collect()
    assert len(rows) == 7
    assert all(r["found"] and r["ok"] for r in rows)


def test_missing_and_mistyped_columns_are_reported_and_stop_the_job(spark, scratch_dir):
    df = bronze(spark, [trip("2023-01-10 10:00:00", "2023-01-10 10:10:00")])
    broken = df.drop("tip_amount").withColumn("PULocationID", F.col("PULocationID").cast("double")).withColumnRenamed(
        "total_amount", "Total_Amount"
    )
    report = {r["column_name"]: r for r in bronze_schema_check(spark, broken).collect()}
    assert report["tip_amount"]["found"] is False and report["tip_amount"]["input_type"] is None
    assert report["total_amount"]["found"] is False
    assert report["PULocationID"]["input_type"] == "double" and report["PULocationID"]["ok"] is False
    assert report["trip_distance"]["ok"] is True
    target = str(scratch_dir / "silver")
    with pytest.raises(StageError):
        silver_refresh(broken, target)
    assert not os.path.exists(target)


def test_typed_time_columns_are_accepted(spark):
    df = bronze(spark, [trip("2023-01-10 10:00:00", "2023-01-10 10:10:00")])
    typed = df.withColumn("tpep_pickup_datetime", F.to_timestamp("tpep_pickup_datetime")).withColumn(
        "tpep_dropoff_datetime", F.to_timestamp("tpep_dropoff_datetime").cast("timestamp_ntz")
    )
    assert all(r["ok"] for r in bronze_schema_check(spark, typed).collect())


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_silver_job_gates_and_counts(spark, scratch_dir):
    # Made-up trips: two clean, one with zero passengers, one with an unreadable drop-off time.
    rows = [trip("2023-01-10 10:00:00", "2023-01-10 10:12:00", zone=4),
            trip("2023-01-10 11:00:00", "2023-01-10 11:05:00", zone=None),
            trip("2023-01-10 12:00:00", "2023-01-10 12:30:00", passengers=0.0),
            trip("2023-01-10 13:00:00", "13:30", zone=4)]
    target = str(scratch_dir / "silver")
    run = silver_refresh(bronze(spark, rows), target)
    assert (run.bronze_rows, run.clean_rows, run.written, run.reason) == (4, 2, True, None)
    assert spark.read.parquet(target).count() == 2

    dirty = silver_refresh(bronze(spark, rows[2:]), target)
    assert (dirty.bronze_rows, dirty.clean_rows, dirty.written, dirty.reason) == (2, 0, False, "no_clean_rows")
    empty = silver_refresh(bronze(spark, []), target)
    assert (empty.bronze_rows, empty.clean_rows, empty.written, empty.reason) == (0, 0, False, "empty_bronze")
    # A stopped run leaves the earlier Silver as it was.
    assert spark.read.parquet(target).count() == 2
