"""Demand patterns per pickup zone: hour-of-day profile clusters and a next-day forecast.

Both start from per-(zone, hour) or per-(zone, day, hour) trip counts, which
aggregate map-side, so the heavy lifting is one shuffle of small partial
counts; the zone profiles and forecasts that follow have one row per zone
(and hour).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.operators.cleaning import PICKUP_HOUR_SQL, add_pickup_hour
from taxilake.operators.kpis import zone_hour_pivot
from taxilake.schemas import HOUR, PICKUP, ZONE

HOUR_COLUMNS = [f"h{h:02d}" for h in range(24)]


def zone_demand_clusters(silver: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """Cluster pickup zones by the shape of their hour-of-day demand (k-means on hourly shares).

    A zone's profile is its share of trips in each hour, so busy and quiet
    zones with the same daily rhythm fall together. Zones with a null id are
    left out; a single zone is cluster 0. Output: PULocationID, cluster, trips, peak_hour (the hour with
    most trips, the earliest on ties). Needs a checkpoint folder on the session.
    """
    # One row per zone: checkpointed so the count, the k-means passes and the
    # final assignment read it from the shared folder instead of rescanning Silver.
    pivot = zone_hour_pivot(silver).where(F.col(ZONE).isNotNull()).checkpoint(eager=True)
    total = sum((F.col(c) for c in HOUR_COLUMNS), F.lit(0))
    shares = pivot.select(
        ZONE, total.alias("trips"), *[(F.col(c) / total).alias(f"s_{c}") for c in HOUR_COLUMNS], *HOUR_COLUMNS
    )
    vectors = VectorAssembler(inputCols=[f"s_{c}" for c in HOUR_COLUMNS], outputCol="features").transform(shares)
    zones = vectors.count()
    if zones < 2:
        clustered = vectors.withColumn("cluster", F.lit(0))
    else:
        means = KMeans(k=min(k, zones), seed=seed, featuresCol="features", predictionCol="cluster")
        clustered = means.fit(vectors).transform(vectors)
    peak = F.array_position(F.array(*HOUR_COLUMNS), F.array_max(F.array(*HOUR_COLUMNS))) - 1
    return clustered.select(
        ZONE, F.col("cluster").cast("int").alias("cluster"), F.col("trips").cast("long").alias("trips"),
        peak.cast("int").alias("peak_hour"),
    )


def hourly_demand_forecast(silver: DataFrame, month: str = "2023-01", weekday_weight: float = 0.5) -> DataFrame:
    """Forecast trips per pickup zone and hour for the day after ``month`` ('YYYY-MM').

    The forecast blends two averages over the month's days, days without
    trips counting as zero: the mean for that zone and hour over all days,
    and over the days sharing the forecast day's weekday. Zone-hours with no
    trips in the month have no row (their forecast is 0). Output:
    forecast_date, PULocationID, hora, forecast_trips, mean_all_days,
    mean_same_weekday.
    """
    first = dt.date.fromisoformat(f"{month}-01")
    target = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    days = [(first + dt.timedelta(days=i)) for i in range((target - first).days)]
    same = [d for d in days if d.weekday() == target.weekday()]
    in_month = silver.where((F.col(PICKUP) >= F.lit(dt.datetime.combine(first, dt.time())))
                            & (F.col(PICKUP) < F.lit(dt.datetime.combine(target, dt.time()))))
    counts = add_pickup_hour(in_month).groupBy(ZONE, HOUR).agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(F.dayofweek(PICKUP) == F.lit((target.isoweekday() % 7) + 1)).alias("_same"),
    )
    mean_all = F.col("_all") / F.lit(float(len(days)))
    mean_same = F.col("_same") / F.lit(float(len(same)))
    return counts.select(
        F.lit(target).alias("forecast_date"),
        ZONE,
        HOUR,
        (F.lit(1.0 - weekday_weight) * mean_all + F.lit(weekday_weight) * mean_same).alias("forecast_trips"),
        mean_all.alias("mean_all_days"),
        mean_same.alias("mean_same_weekday"),
    )


def forecast_holdout_error(silver: DataFrame, month: str = "2023-01", weekday_weight: float = 0.5) -> DataFrame:
    """Score the next-day forecast on the last day of ``month``, held out from its history.

    The forecast for the month's last day is built as ``hourly_demand_forecast``
    builds the next day's, but from the days before it only, and compared with
    that day's actual trips per pickup zone and hour. A same-hour-previous-day
    baseline is scored on the same zone-hours, so the forecast has a bar to
    clear. Zone-hours count when they have a trip on any day of the month; the
    null zone is a zone of its own. One aggregation gives every zone-hour's
    history, baseline and actual counts, so the score costs one shuffle of
    partial counts. Output, one row: holdout_date, history_days, zone_hours,
    actual_trips, forecast_mae, baseline_mae.
    """
    first = dt.date.fromisoformat(f"{month}-01")
    after = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    target = after - dt.timedelta(days=1)
    history = [first + dt.timedelta(days=i) for i in range((target - first).days)]
    same = [d for d in history if d.weekday() == target.weekday()]
    day = F.to_date(PICKUP)
    before = day < F.lit(target)
    counts = add_pickup_hour(silver.where((day >= F.lit(first)) & (day <= F.lit(target)))).groupBy(ZONE, HOUR).agg(
        F.count_if(before).alias("_all"),
        F.count_if(before & (F.dayofweek(PICKUP) == F.lit((target.isoweekday() % 7) + 1))).alias("_same"),
        F.count_if(day == F.lit(target - dt.timedelta(days=1))).alias("_yesterday"),
        F.count_if(day == F.lit(target)).alias("_actual"),
    )
    forecast = (F.lit(1.0 - weekday_weight) * F.col("_all") / F.lit(float(len(history)))
                + F.lit(weekday_weight) * F.col("_same") / F.lit(float(max(len(same), 1))))
    return counts.agg(
        F.lit(target).alias("holdout_date"),
        F.lit(len(history)).alias("history_days"),
        F.count(F.lit(1)).alias("zone_hours"),
        F.coalesce(F.sum("_actual"), F.lit(0)).cast("long").alias("actual_trips"),
        F.avg(F.abs(forecast - F.col("_actual"))).alias("forecast_mae"),
        F.avg(F.abs(F.col("_yesterday") - F.col("_actual")).cast("double")).alias("baseline_mae"),
    )


def forecast_error(forecast: DataFrame, actual_silver: DataFrame, day: dt.date) -> DataFrame:
    """Mean absolute error of a forecast against the trips of ``day``, over zone-hours seen in either."""
    actual = add_pickup_hour(actual_silver.where(F.to_date(PICKUP) == F.lit(day))).groupBy(ZONE, HOUR).agg(
        F.count(F.lit(1)).alias("actual")
    )
    joined = forecast.join(
        actual, forecast[ZONE].eqNullSafe(actual[ZONE]) & (forecast[HOUR] == actual[HOUR]), "full"
    )
    err = F.abs(F.coalesce(F.col("forecast_trips"), F.lit(0.0)) - F.coalesce(F.col("actual"), F.lit(0)))
    return joined.agg(F.avg(err).alias("mae"), F.count(F.lit(1)).alias("zone_hours"))


def forecast_holdout_error_sql(month: str = "2023-01", weekday_weight: float = 0.5) -> str:
    """Reference SQL (DuckDB, over a view named taxi_trips) for ``forecast_holdout_error``."""
    first = dt.date.fromisoformat(f"{month}-01")
    target = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    history = [first + dt.timedelta(days=i) for i in range((target - first).days)]
    same = max(1, sum(1 for d in history if d.weekday() == target.weekday()))
    day = f"CAST({PICKUP} AS DATE)"
    t, y = f"DATE '{target}'", f"DATE '{target - dt.timedelta(days=1)}'"
    return (
        f"WITH c AS (SELECT {ZONE}, {HOUR}, "
        f"count(*) FILTER (WHERE {day} < {t}) AS h_all, "
        f"count(*) FILTER (WHERE {day} < {t} AND dayofweek({PICKUP}) = dayofweek({t})) AS h_same, "
        f"count(*) FILTER (WHERE {day} = {y}) AS yesterday, "
        f"count(*) FILTER (WHERE {day} = {t}) AS actual "
        f"FROM ({PICKUP_HOUR_SQL}) WHERE {day} BETWEEN DATE '{first}' AND {t} GROUP BY {ZONE}, {HOUR}) "
        f"SELECT {t} AS holdout_date, CAST({len(history)} AS INTEGER) AS history_days, count(*) AS zone_hours, "
        f"CAST(coalesce(sum(actual), 0) AS BIGINT) AS actual_trips, "
        f"avg(abs({1.0 - weekday_weight} * h_all / {float(len(history))} + {weekday_weight} * h_same / {float(same)} "
        f"- actual)) AS forecast_mae, "
        f"avg(abs(CAST(yesterday AS DOUBLE) - actual)) AS baseline_mae FROM c"
    )


FORECAST_HOLDOUT_ERROR_SQL = forecast_holdout_error_sql()
