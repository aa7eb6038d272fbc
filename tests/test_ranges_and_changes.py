"""Routes from stored sketches, differences between deliveries, and bursts whatever the order of arrival."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from taxilake import queries
from taxilake.operators import hash_marks, sketches
from taxilake.operators.cleaning import clean_trips
from taxilake.operators.quality import delivery_changes, distinct_trips


def test_every_range_of_days_is_close_to_the_exact_count(spark, data_root, scratch_dir):
    silver = queries.silver_clean(spark, str(data_root / "sf0.01"))
    early = F.col("tpep_pickup_datetime") < "2023-01-20"
    for part in (~early, early, early):  # in any order, and some trips twice
        sketches.store_route_sketches(silver.where(part), f"{scratch_dir}/routes")
    found = {(r.first_day, r.last_day): r.routes for r in sketches.routes_by_range(spark, f"{scratch_dir}/routes").collect()}
    assert len(found) == 496
    driven = silver.select(F.to_date("tpep_pickup_datetime").alias("day"), "PULocationID", "DOLocationID").dropna().distinct().collect()
    by_day = {}
    for r in driven:
        by_day.setdefault(r.day, set()).add((r[1], r[2]))
    for (first, last), routes in found.items():
        exact = len(set().union(*(by_day.get(first + timedelta(days=i), set()) for i in range((last - first).days + 1))))
        assert abs(routes - exact) <= 0.05 * exact
    quiet = sketches.routes_by_range(spark, f"{scratch_dir}/routes", "2020-02")
    assert quiet.count() == 29 * 30 // 2 and {r.routes for r in quiet.collect()} == {0}
    assert quiet.agg(F.max("last_day")).first()[0] == date(2020, 2, 29)


def test_changes_between_deliveries_equal_both_differences(spark, data_root):
    trips = spark.read.parquet(f"{data_root}/odd/taxi_trips.parquet")
    nan, zero = (trips.limit(40).withColumn("tip_amount", F.lit(value)) for value in (float("nan"), 0.0))
    earlier = trips.where("payment_type != 0 OR payment_type IS NULL").union(nan).union(zero)
    later = trips.distinct().union(nan).union(zero.withColumn("tip_amount", F.lit(-0.0)))
    found = delivery_changes(earlier, later)
    added, removed = later.exceptAll(earlier).groupBy(trips.columns).count(), earlier.exceptAll(later).groupBy(trips.columns).count()
    expected = added.union(removed.withColumn("count", -F.col("count"))).withColumnRenamed("count", "change")
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0
    assert found.agg(F.sum("change")).first()[0] == later.count() - earlier.count()
    turned = delivery_changes(later, earlier).withColumn("change", -F.col("change"))
    assert turned.exceptAll(found).count() == 0 and delivery_changes(later, later).count() == 0


def test_rows_are_picked_by_hash_without_moving_the_others(spark, capsys):
    rows = spark.range(-20_000, 20_000, numPartitions=4).withColumn("name", F.col("id").cast("string"))
    value = F.xxhash64("id")
    wanted = rows.where("id % 3 = 0")
    found, others = hash_marks.split(rows, value, hash_marks.mark(wanted.select(value.alias("_hash"))))
    assert wanted.exceptAll(found).count() == 0 and found.count() <= wanted.count() + 100
    assert found.unionByName(others).exceptAll(rows).count() == 0 and found.count() + others.count() == rows.count()
    none, every = hash_marks.split(rows, value, hash_marks.mark(wanted.where("id IS NULL").select(value.alias("_hash"))))
    assert none.count() == 0 and every.count() == rows.count()
    found.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_distinct_trips_are_those_of_spark(spark, data_root):
    trips = spark.read.parquet(f"{data_root}/odd/taxi_trips.parquet")
    nan, zero, other = (trips.limit(40).withColumn("tip_amount", F.lit(value)) for value in (float("nan"), 0.0, -0.0))
    trips = trips.union(nan).union(nan).union(zero).union(other)
    found, expected = distinct_trips(trips), trips.distinct()
    assert found.count() == expected.count() and found.exceptAll(expected).count() == 0
