"""Approximate aggregates over clean trips, with their error bounds.

* Quantiles: ``percentile_approx`` (Greenwald-Khanna summaries merged across
  tasks); with accuracy A the rank error is at most n / A.
* Distinct counts: ``approx_count_distinct`` (HyperLogLog++), relative
  standard deviation ``rsd``; its registers merge across tasks, so memory
  per group is fixed whatever the input size.
* Heavy hitters: per-zone counts aggregate map-side, so each task ships at
  most one row per zone it saw; the counts are then exact, which is within
  any error bound, and the threshold is a scalar subquery on the total.
* Distinct counts over ranges of days: a HyperLogLog sketch per day is stored and
  merged when a range is asked for, so trips are read once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.functions.timestamps import epoch_seconds
from taxilake.operators.cleaning import add_pickup_hour
from taxilake.schemas import DROPOFF_ZONE, DURATION, HOUR, PASSENGERS, PICKUP, ZONE
from taxilake.session import checkpointed


def approx_duration_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of duration per passenger count; exact trip counts."""
    q = F.percentile_approx(DURATION, [0.5, 0.9], accuracy)
    return (
        silver.groupBy(PASSENGERS)
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select(PASSENGERS, "trips", F.col("_q")[0].alias("p50_min"), F.col("_q")[1].alias("p90_min"))
    )


def approx_route_count(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct (pickup zone, drop-off zone) pairs, pairs with a null id left out."""
    pairs = silver.where(F.col(ZONE).isNotNull() & F.col(DROPOFF_ZONE).isNotNull())
    return pairs.agg(F.approx_count_distinct(F.struct(ZONE, DROPOFF_ZONE), rsd).alias("routes"))


def approx_top_zones(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup zones holding at least ``share`` of all clean trips, with their trip counts.

    Null zones are ignored; the total they are compared with counts every
    clean trip. Trips are read once: the total is summed from the stored counts.
    """
    counts = checkpointed(silver.groupBy(ZONE).agg(F.count(F.lit(1)).alias("est_trips")))
    total = counts.agg(F.sum("est_trips"))
    return counts.where(F.col(ZONE).isNotNull() & (F.col("est_trips") >= F.lit(share) * total.scalar()))


def approx_zones_per_hour(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-null pickup zones per hour of day."""
    return add_pickup_hour(silver).groupBy(HOUR).agg(F.approx_count_distinct(ZONE, rsd).alias("zones"))


#: Binary logarithm of a daily sketch's registers: a standard error of 0.6 %, in at most 32 KB a day.
SKETCH_SIZE = 15
SKETCH_SCHEMA = "sketch binary, day date"


def store_route_sketches(silver: DataFrame, path: str) -> None:
    """Add to ``path`` a sketch of the routes (pickup and drop-off zone) driven on each UTC day of some clean trips.

    Stored days are not touched. More trips of a stored day add a second sketch for it; both count, and repeated trips
    change nothing.
    """
    day = F.date_from_unix_date(F.floor(epoch_seconds(PICKUP) / 86_400).cast("int"))
    routes = silver.where(F.col(ZONE).isNotNull() & F.col(DROPOFF_ZONE).isNotNull())
    sketches = routes.groupBy(day.alias("day")).agg(F.hll_sketch_agg(F.xxhash64(ZONE, DROPOFF_ZONE), F.lit(SKETCH_SIZE)).alias("sketch"))
    sketches.repartition("day").write.mode("append").partitionBy("day").parquet(path)


def routes_by_range(spark: SparkSession, path: str, month: str = "2023-01") -> DataFrame:
    """Estimated number of distinct routes in every range of whole days of ``month`` ('YYYY-MM'), from stored sketches alone."""
    first = dt.date.fromisoformat(f"{month}-01")
    last = (first + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("first_day"))
    ranges = days.withColumn("last_day", F.explode(F.sequence("first_day", F.lit(last))))
    stored = spark.read.schema(SKETCH_SCHEMA).parquet(path).where(F.col("day").between(first, last))
    within = stored.withColumn("first_day", F.explode(F.sequence(F.lit(first), "day"))).withColumn("last_day", F.explode(F.sequence("day", F.lit(last))))
    merged = within.groupBy("first_day", "last_day").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes"))
    return ranges.join(merged, ["first_day", "last_day"], "left").withColumn("routes", F.coalesce("routes", F.lit(0)).cast("long"))
