"""KPI aggregations over clean (Silver) trips.

Every grouping here has a single key and uses decomposable aggregates (sum,
count, means from whole-step sums, exact order statistics), so Spark plans a partial aggregate
before the shuffle and a final one after it: a hot key such as a zone with a
third of all trips is combined map-side and never lands whole in one task.

``kpi_tables`` computes the three Gold tables in one scan with GROUPING SETS,
which is what the Gold job and the reports use; the single-table functions
are the same aggregates for callers who need one. Rounded means come from
``rounded_mean``: the same cents on every run, whatever order rows are summed in.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.functions.numbers import exact_sum, percent, round2, rounded_mean, rounded_mean_sql
from taxilake.functions.timestamps import epoch_seconds
from taxilake.operators.cleaning import PICKUP_HOUR_SQL, SILVER_CLEAN_SQL, add_pickup_hour
from taxilake.schemas import (
    DISTANCE,
    DISTANCE_MEAN,
    DROPOFF_ZONE,
    DURATION,
    DURATION_MEAN,
    HOUR,
    PASSENGERS,
    PICKUP,
    REVENUE_TOTAL,
    TIP,
    TIP_MEAN,
    TOTAL,
    TRIPS,
    ZONE,
)


# Grids the averaged columns lie on: money and miles in hundredths, durations in
# whole seconds (minutes * 60). Means over them are rounded exactly.
CENTS = 100
SECONDS = 60


def _trip_count():
    return F.count(F.lit(1)).alias(TRIPS)


def finance_aggregates():
    """Revenue total and mean tip rounded to 2 decimals, and the trip count."""
    return [
        round2(exact_sum(TOTAL, CENTS)).alias(REVENUE_TOTAL),
        rounded_mean(TIP, CENTS).alias(TIP_MEAN),
        _trip_count(),
    ]


def kpi_finance(silver: DataFrame) -> DataFrame:
    """Per pickup hour of day, all dates pooled: revenue, mean tip, trips."""
    return add_pickup_hour(silver).groupBy(HOUR).agg(*finance_aggregates())


def kpi_operations(silver: DataFrame) -> DataFrame:
    """Per passenger count: mean duration and mean distance (2 decimals), trips."""
    return silver.groupBy(PASSENGERS).agg(
        rounded_mean(DURATION, SECONDS).alias(DURATION_MEAN),
        rounded_mean(DISTANCE, CENTS).alias(DISTANCE_MEAN),
        _trip_count(),
    )


def kpi_demand(silver: DataFrame) -> DataFrame:
    """Trips per pickup zone; the null zone is a row of its own."""
    return silver.groupBy(ZONE).agg(_trip_count())


def kpi_tables(silver: DataFrame, materialize=None) -> dict[str, DataFrame]:
    """The finance, operations and demand KPIs from a single scan of Silver.

    One GROUPING SETS aggregation replaces three scans; the result has at
    most hours + passenger counts + zones rows, and each KPI is a filter on
    its grouping id. ``materialize`` (for example ``DataFrame.checkpoint``)
    is applied to that small combined result, so several actions on the
    three KPIs read Silver once. Keys are ``kpi_financiero``,
    ``kpi_operativo``, ``kpi_demanda``.
    """
    rows = add_pickup_hour(silver).groupingSets([[HOUR], [PASSENGERS], [ZONE]], HOUR, PASSENGERS, ZONE).agg(
        F.grouping_id().alias("_set"),
        exact_sum(TOTAL, CENTS).alias("_revenue"),
        rounded_mean(TIP, CENTS).alias("_tip"),
        rounded_mean(DURATION, SECONDS).alias("_minutes"),
        rounded_mean(DISTANCE, CENTS).alias("_distance"),
        _trip_count(),
    )
    if materialize is not None:
        rows = materialize(rows)
    # grouping_id bits follow (hora, passenger_count, PULocationID): 1 marks a rolled-up column.
    finance = rows.where(F.col("_set") == 3).select(
        HOUR, round2("_revenue").alias(REVENUE_TOTAL), F.col("_tip").alias(TIP_MEAN), TRIPS
    )
    operations = rows.where(F.col("_set") == 5).select(
        PASSENGERS, F.col("_minutes").alias(DURATION_MEAN), F.col("_distance").alias(DISTANCE_MEAN), TRIPS
    )
    demand = rows.where(F.col("_set") == 6).select(ZONE, TRIPS)
    return {"kpi_financiero": finance, "kpi_operativo": operations, "kpi_demanda": demand}


def _clock_hour():
    """Start of the UTC clock hour of the pickup."""
    seconds = epoch_seconds(PICKUP)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def finance_by_date_hour(silver: DataFrame) -> DataFrame:
    """Finance KPI per clock hour of pickup (date and hour), stray dates included."""
    return silver.groupBy(_clock_hour().alias("hour_start")).agg(*finance_aggregates())


def finance_with_total(silver: DataFrame) -> DataFrame:
    """Finance KPI per hour of day plus one grand-total row (hora null, is_total true).

    A ROLLUP computes both in one pass; the total is rounded from the exact
    sum and mean over all trips, not from the hourly figures. Without trips,
    where a ROLLUP gives no row at all, the total is a row of its own.
    """
    rolled = add_pickup_hour(silver).rollup(HOUR).agg(F.grouping_id().cast("int").alias("_set"), *finance_aggregates())
    nothing = silver.sparkSession.range(1).select(
        F.lit(None).cast("int").alias(HOUR), F.lit(1).alias("_set"),
        F.lit(None).cast("double").alias(REVENUE_TOTAL), F.lit(None).cast("double").alias(TIP_MEAN), F.lit(0).cast("long").alias(TRIPS),
    )
    rolled = rolled.unionByName(nothing.join(rolled.select("_set"), "_set", "left_anti"))
    return rolled.select(HOUR, (F.col("_set") == 1).alias("is_total"), REVENUE_TOTAL, TIP_MEAN, TRIPS)


def route_demand(silver: DataFrame) -> DataFrame:
    """Trips, unrounded revenue and mean distance per pickup-to-drop-off zone pair."""
    return silver.groupBy(ZONE, DROPOFF_ZONE).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(TOTAL).alias("revenue"),
        F.avg(DISTANCE).alias("mean_distance"),
    )


def zone_hour_pivot(silver: DataFrame) -> DataFrame:
    """Zone by hour-of-day trip matrix: one row per pickup zone, columns h00..h23.

    Conditional counts in one hash aggregate: no second pivot pass and no
    list of pivot values to collect first.
    """
    hours = add_pickup_hour(silver)
    return hours.groupBy(ZONE).agg(*[F.count_if(F.col(HOUR) == h).alias(f"h{h:02d}") for h in range(24)])


def duration_percentiles(silver: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of duration per passenger count.

    Each is the duration at rank ceil(p * n) of the group sorted ascending,
    an actual duration. Durations are whole seconds, so trips are first counted
    per duration in one scan; the running sum then sees a row per distinct
    duration, however many trips a passenger count holds.
    """
    counts = silver.where(F.col(DURATION).isNotNull()).groupBy(PASSENGERS, DURATION).agg(F.count(F.lit(1)).alias("_count"))
    group = Window.partitionBy(PASSENGERS)
    up_to = F.sum("_count").over(group.orderBy(DURATION).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.select(PASSENGERS, DURATION, up_to.alias("_up_to"), F.sum("_count").over(group).alias("_trips"))
    return ranked.groupBy(PASSENGERS).agg(
        F.max("_trips").alias("trips"),
        F.min(F.when(F.col("_up_to") * 2 >= F.col("_trips"), F.col(DURATION))).alias("p50_min"),
        F.min(F.when(F.col("_up_to") * 10 >= F.col("_trips") * 9, F.col(DURATION))).alias("p90_min"),
    )


def distance_per_passenger(silver: DataFrame) -> DataFrame:
    """Mean over trips of distance / passengers, per passenger count."""
    return silver.groupBy(PASSENGERS).agg(
        F.avg(F.try_divide(F.col(DISTANCE), F.col(PASSENGERS))).alias("distance_per_passenger"),
        F.count(F.lit(1)).alias("trips"),
    )


def passenger_duration_corr(silver: DataFrame) -> DataFrame:
    """Pearson correlation of passenger count and duration over all clean trips.

    Null with fewer than two trips or a constant column (``try_divide``
    instead of ``corr``, which raises on zero variance under ANSI mode).
    """
    x, y = F.col(PASSENGERS), F.col(DURATION)
    raw = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return silver.agg(F.count(F.lit(1)).alias("trips"), raw.alias("_corr")).select(
        "trips",
        F.when(F.isnan("_corr"), F.col("_corr"))
        .when(F.col("_corr") > 1, F.lit(1.0))
        .when(F.col("_corr") < -1, F.lit(-1.0))
        .otherwise(F.col("_corr"))
        .alias("corr"),
    )


def pickup_month_outliers(silver: DataFrame, month: str = "2023-01") -> DataFrame:
    """Clean trips per pickup month ('YYYY-MM', UTC) for months other than ``month``."""
    months = silver.groupBy(F.date_format(PICKUP, "yyyy-MM").alias("month")).agg(F.count(F.lit(1)).alias("trips"))
    return months.where(F.col("month") != F.lit(month))


def top_zones_per_hour(silver: DataFrame, k: int = 3) -> DataFrame:
    """For each hour of day, the k pickup zones with most trips (zone ascending, null last, on ties).

    Counts are aggregated first; the ranking then runs on at most
    hours x zones rows, and Spark's window group limit keeps only k rows per
    hour in each task before the window shuffle.
    """
    counts = add_pickup_hour(silver).groupBy(HOUR, ZONE).agg(F.count(F.lit(1)).alias("trips"))
    order = Window.partitionBy(HOUR).orderBy(F.desc("trips"), F.asc_nulls_last(ZONE))
    ranked = counts.withColumn("position", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("position") <= k).select(HOUR, "position", ZONE, "trips")


def zone_boroughs(zones: DataFrame) -> DataFrame:
    """One row per LocationID: the Borough of its lookup row with the smallest Zone name.

    Lookup ids repeated with different names therefore count once.
    """
    return zones.groupBy("LocationID").agg(F.min_by("Borough", "Zone").alias("Borough"))


def demand_by_borough(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean trips and contributing zones per pickup borough.

    Trips are aggregated per zone before the join, so the join sees one row
    per zone on each side; the planner broadcasts the lookup side when its
    size estimate is under the broadcast threshold. Null, unknown and
    borough-less zones fall into the null borough.
    """
    demand = kpi_demand(silver)
    lookup = zone_boroughs(zones)
    joined = demand.join(lookup, demand[ZONE] == lookup["LocationID"], "left")
    return joined.groupBy("Borough").agg(F.count(ZONE).alias("zones"), F.sum(TRIPS).alias("trips"))


def zone_change(before: DataFrame, before_days: tuple[str, str], after: DataFrame, after_days: tuple[str, str]) -> DataFrame:
    """Trips and revenue a day per pickup zone in two periods (first day, day after the last; UTC), and the change of trips in percent.

    Both deliveries are added up together, so a zone that is new or has
    disappeared keeps its row, and null is a zone of its own.
    """

    def per_day(trips: DataFrame, days: tuple[str, str], name: str) -> DataFrame:
        start, end = (date.fromisoformat(d) for d in days)
        seconds = [int(datetime(d.year, d.month, d.day, tzinfo=timezone.utc).timestamp()) for d in (start, end)]
        during = trips.where((epoch_seconds(PICKUP) >= seconds[0]) & (epoch_seconds(PICKUP) < seconds[1]))
        counts = during.groupBy(ZONE).agg(F.count("*").alias("trips"), F.coalesce(exact_sum(TOTAL, CENTS), F.lit(0.0)).alias("revenue"))
        return counts.select(ZONE, F.lit(name).alias("period"), *[(F.col(c) / (end - start).days).alias(c) for c in ("trips", "revenue")])

    periods = per_day(before, before_days, "before").unionByName(per_day(after, after_days, "after"))
    figures = [
        F.coalesce(F.sum(F.when(F.col("period") == period, F.col(c))), F.lit(0.0)).alias(f"{c}_{period}")
        for c in ("trips", "revenue") for period in ("before", "after")
    ]
    change = percent(F.col("trips_after") - F.col("trips_before"), "trips_before").alias("trips_change_pct")
    return periods.groupBy(ZONE).agg(*figures).select("*", change)


# Reference SQL (DuckDB) for the aggregations above.
KPI_FINANCE_SQL = (
    f"SELECT {HOUR}, round(sum({TOTAL}), 2) AS {REVENUE_TOTAL}, {rounded_mean_sql(TIP, CENTS)} AS {TIP_MEAN}, "
    f"count(*) AS {TRIPS} FROM ({PICKUP_HOUR_SQL}) GROUP BY {HOUR}"
)

KPI_OPERATIONS_SQL = (
    f"SELECT {PASSENGERS}, {rounded_mean_sql(DURATION, SECONDS)} AS {DURATION_MEAN}, "
    f"{rounded_mean_sql(DISTANCE, CENTS)} AS {DISTANCE_MEAN}, count(*) AS {TRIPS} "
    f"FROM ({SILVER_CLEAN_SQL}) GROUP BY {PASSENGERS}"
)

KPI_DEMAND_SQL = f"SELECT {ZONE}, count(*) AS {TRIPS} FROM ({SILVER_CLEAN_SQL}) GROUP BY {ZONE}"

FINANCE_BY_DATE_HOUR_SQL = (
    f"SELECT date_trunc('hour', {PICKUP}) AS hour_start, round(sum({TOTAL}), 2) AS {REVENUE_TOTAL}, "
    f"{rounded_mean_sql(TIP, CENTS)} AS {TIP_MEAN}, count(*) AS {TRIPS} FROM ({SILVER_CLEAN_SQL}) GROUP BY 1"
)

FINANCE_WITH_TOTAL_SQL = (
    f"SELECT {HOUR}, false AS is_total, {REVENUE_TOTAL}, {TIP_MEAN}, {TRIPS} FROM ({KPI_FINANCE_SQL}) "
    f"UNION ALL SELECT CAST(NULL AS INTEGER), true, round(sum({TOTAL}), 2), {rounded_mean_sql(TIP, CENTS)}, count(*) "
    f"FROM ({SILVER_CLEAN_SQL})"
)

ROUTE_DEMAND_SQL = (
    f"SELECT {ZONE}, {DROPOFF_ZONE}, count(*) AS trips, sum({TOTAL}) AS revenue, "
    f"avg({DISTANCE}) AS mean_distance FROM ({SILVER_CLEAN_SQL}) GROUP BY {ZONE}, {DROPOFF_ZONE}"
)

ZONE_HOUR_PIVOT_SQL = (
    f"SELECT {ZONE}, "
    + ", ".join(f"count(*) FILTER (WHERE {HOUR} = {h}) AS h{h:02d}" for h in range(24))
    + f" FROM ({PICKUP_HOUR_SQL}) GROUP BY {ZONE}"
)

DURATION_PERCENTILES_SQL = (
    f"SELECT {PASSENGERS}, count(*) AS trips, "
    f"quantile_disc({DURATION}, 0.5) AS p50_min, quantile_disc({DURATION}, 0.9) AS p90_min "
    f"FROM ({SILVER_CLEAN_SQL}) GROUP BY {PASSENGERS}"
)

DISTANCE_PER_PASSENGER_SQL = (
    f"SELECT {PASSENGERS}, avg({DISTANCE} / {PASSENGERS}) AS distance_per_passenger, count(*) AS trips "
    f"FROM ({SILVER_CLEAN_SQL}) GROUP BY {PASSENGERS}"
)

PASSENGER_DURATION_CORR_SQL = (
    f"SELECT count(*) AS trips, CASE WHEN count(*) < 2 OR var_samp({PASSENGERS}) = 0 "
    f"OR var_samp({DURATION}) = 0 THEN NULL "
    f"ELSE covar_samp({PASSENGERS}, {DURATION}) / (stddev_samp({PASSENGERS}) * stddev_samp({DURATION})) END AS corr "
    f"FROM ({SILVER_CLEAN_SQL})"
)

PICKUP_MONTH_OUTLIERS_SQL = (
    f"SELECT strftime({PICKUP}, '%Y-%m') AS month, count(*) AS trips FROM ({SILVER_CLEAN_SQL}) "
    "GROUP BY 1 HAVING month <> '2023-01'"
)

TOP_ZONES_PER_HOUR_SQL = (
    f"SELECT {HOUR}, CAST(position AS INTEGER) AS position, {ZONE}, trips FROM ("
    f"SELECT {HOUR}, {ZONE}, trips, row_number() OVER (PARTITION BY {HOUR} "
    f"ORDER BY trips DESC, {ZONE} ASC NULLS LAST) AS position FROM ("
    f"SELECT {HOUR}, {ZONE}, count(*) AS trips FROM ({PICKUP_HOUR_SQL}) GROUP BY {HOUR}, {ZONE})) "
    "WHERE position <= 3"
)

DEMAND_BY_BOROUGH_SQL = (
    "WITH lookup AS (SELECT LocationID, arg_min(Borough, Zone) AS Borough FROM taxi_zones GROUP BY LocationID), "
    f"demand AS ({KPI_DEMAND_SQL}) "
    f"SELECT l.Borough, count(d.{ZONE}) AS zones, sum(d.{TRIPS}) AS trips "
    f"FROM demand d LEFT JOIN lookup l ON d.{ZONE} = l.LocationID GROUP BY l.Borough"
)

ZONE_MONTH_CHANGE_SQL = (
    f"WITH trips AS (SELECT {ZONE}, {TOTAL}, 31.0 AS days, 1 AS earlier FROM ({SILVER_CLEAN_SQL}) "
    f"WHERE {PICKUP} >= '2023-01-01' AND {PICKUP} < '2023-02-01' "
    f"UNION ALL SELECT {ZONE}, {TOTAL}, 7.0, 0 FROM ({SILVER_CLEAN_SQL.replace('taxi_trips', 'taxi_trips_next')}) "
    f"WHERE {PICKUP} >= '2023-02-01' AND {PICKUP} < '2023-02-08'), "
    f"zones AS (SELECT {ZONE}, count(*) FILTER (WHERE earlier = 1) / 31 AS trips_before, "
    "count(*) FILTER (WHERE earlier = 0) / 7 AS trips_after, "
    f"coalesce(sum({TOTAL}) FILTER (WHERE earlier = 1), 0) / 31 AS revenue_before, "
    f"coalesce(sum({TOTAL}) FILTER (WHERE earlier = 0), 0) / 7 AS revenue_after FROM trips GROUP BY {ZONE}) "
    "SELECT *, CASE WHEN trips_before > 0 THEN (trips_after - trips_before) * 100 / trips_before END AS trips_change_pct FROM zones"
)
