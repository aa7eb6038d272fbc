"""A forecast for every day from the trips before it, scored once the day has come.

Each day is a run of its own, as a nightly job makes it. It forecasts from
stored daily counts of the days before, writes the forecast, and only then counts the
day's trips. They are stored in turn, so no later run reads those trips again.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.operators.cleaning import add_pickup_hour
from taxilake.schemas import HOUR, PICKUP, ZONE

COUNTS = f"{ZONE} bigint, {HOUR} int, day date, trips bigint"
FORECASTS = f"{ZONE} bigint, {HOUR} int, day date, mean_trips double, forecast_trips bigint, day_before bigint"


def count_days(silver: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Trips per zone, hour and day, for pickups from ``first`` to ``last``; trips without a zone are left out."""
    begin, end = (dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in (first, last + dt.timedelta(days=1)))
    within = silver.where((F.col(PICKUP) >= F.lit(begin)) & (F.col(PICKUP) < F.lit(end)) & F.col(ZONE).isNotNull())
    return add_pickup_hour(within).groupBy(ZONE, HOUR, F.to_date(PICKUP).alias("day")).agg(F.count(F.lit(1)).alias("trips"))


def forecast_day(zones: DataFrame, counts: DataFrame, day: dt.date, history_days: int = 28, weekday_weight: float = 0.5) -> DataFrame:
    """Trips to expect on ``day`` in each hour of all ``zones``, from ``counts`` of the days before it.

    ``mean_trips`` blends the mean over the last ``history_days`` days with the mean over those of the same weekday. Days before
    the first stored one don't count; later days without trips do, as zero. ``forecast_trips`` is the median of a
    Poisson distribution with that mean: forecasts are scored by absolute error, which the median keeps lowest, above all in
    quiet zones. ``day_before`` is what the day before had.
    """
    start = day - dt.timedelta(days=history_days)
    past = counts.where((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(day)))
    known = F.least(F.datediff(F.lit(day), F.min("day")), F.lit(history_days)).alias("days")
    same = F.pmod(F.datediff(F.lit(day), F.col("day")), F.lit(7)) == 0
    sums = past.groupBy(ZONE, HOUR).agg(
        F.sum("trips").alias("all"),
        F.sum(F.when(same, F.col("trips"))).alias("same"),
        F.sum(F.when(F.col("day") == F.lit(day - dt.timedelta(days=1)), F.col("trips"))).alias("before"),
    )
    hours = zones.withColumn(HOUR, F.explode(F.sequence(F.lit(0), F.lit(23))))
    joined = hours.join(sums, [ZONE, HOUR], "left").join(F.broadcast(past.agg(known)))  # one row

    def mean(total, days):
        return F.coalesce(F.col(total) / days, F.lit(0.0))

    weeks = F.floor(F.col("days") / 7)
    overall = mean("all", F.col("days"))
    weekly = F.when(weeks > 0, mean("same", F.greatest(weeks, F.lit(1)))).otherwise(overall)
    expected = (1 - weekday_weight) * overall + weekday_weight * weekly
    # Up to a mean of log 2 the median is 0; beyond it, this comes within a ten-thousandth of where it steps up.
    median = F.when(expected > math.log(2), F.greatest(F.floor(expected + 1 / 3 - 0.0196 / expected), F.lit(1))).otherwise(0)
    return joined.select(
        ZONE, HOUR, F.lit(day).alias("day"), expected.alias("mean_trips"), median.cast("long").alias("forecast_trips"),
        F.coalesce("before", F.lit(0)).cast("long").alias("day_before"),
    )


def run_days(silver: DataFrame, folder: str, first: dt.date, last: dt.date, history_days: int = 28) -> DataFrame:
    """Forecast and score each day from ``first`` to ``last``; one row a day, none if no trip has a zone.

    Forecasts stay in ``folder``/forecasts and daily counts in ``folder``/counts, a subfolder for each day. A run that is repeated replaces
    its own day. Columns: day, trips (its pickups), mae_forecast and mae_baseline, the mean absolute errors of the forecast and of
    repeating the day before, over all zones and hours.
    """
    spark = silver.sparkSession
    silver.where(F.col(ZONE).isNotNull()).select(F.col(ZONE).cast("long").alias(ZONE)).distinct().write.mode("overwrite").parquet(f"{folder}/zones")
    zones = spark.read.parquet(f"{folder}/zones")

    def store(table: DataFrame, kind: str, day: dt.date) -> None:
        table.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{kind}/{day}")

    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    before = first - dt.timedelta(days=1)
    store(count_days(silver, first - dt.timedelta(days=history_days), before), "counts", before)
    for number, day in enumerate(days):
        counts = spark.read.schema(COUNTS).parquet(*[f"{folder}/counts/{d}" for d in (before, *days[:number])])
        store(forecast_day(zones, counts, day, history_days), "forecasts", day)
        store(count_days(silver, day, day), "counts", day)

    forecasts = spark.read.schema(FORECASTS).parquet(*[f"{folder}/forecasts/{d}" for d in days])
    real = spark.read.schema(COUNTS).parquet(*[f"{folder}/counts/{d}" for d in days])
    trips = F.coalesce("trips", F.lit(0))
    return forecasts.join(real, [ZONE, HOUR, "day"], "left").groupBy("day").agg(
        F.sum(trips).alias("trips"),
        F.avg(F.abs(F.col("forecast_trips") - trips)).alias("mae_forecast"),
        F.avg(F.abs(F.col("day_before") - trips)).alias("mae_baseline"),
    )
