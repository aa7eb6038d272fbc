"""Arg-max, ranking, top-N, shares and concentration over the KPI tables.

These run on KPI tables (one row per hour, passenger count or zone), but
none of them relies on that being small: arg-max and top-N are planned as
``TakeOrderedAndProject`` (a per-task top-k merged at the end), totals are
scalar subqueries, and the full demand ranking uses ``number_rows``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilake.functions.numbers import fixed_text, percent, whole_label
from taxilake.operators.kpis import KPI_DEMAND_SQL, KPI_FINANCE_SQL, KPI_OPERATIONS_SQL
from taxilake.operators.ordering import number_rows
from taxilake.schemas import (
    DISTANCE_MEAN,
    DURATION_MEAN,
    HOUR,
    PASSENGERS,
    REVENUE_TOTAL,
    TIP_MEAN,
    TRIPS,
    ZONE,
)


def arg_max(df: DataFrame, measure: str, key: str) -> DataFrame:
    """The whole row with the largest ``measure``; ties go to the smallest ``key``.

    Null and NaN measures are skipped (Spark would rank NaN highest); no row
    remains when no measure is usable.
    """
    m = F.col(measure)
    usable = df.where(m.isNotNull() & ~F.isnan(m.cast("double")))
    return usable.orderBy(F.desc(measure), F.asc_nulls_last(key)).limit(1)


def peak_revenue_hour(finance: DataFrame) -> DataFrame:
    return arg_max(finance, REVENUE_TOTAL, HOUR)


def peak_volume_hour(finance: DataFrame) -> DataFrame:
    return arg_max(finance, TRIPS, HOUR)


def peak_tip_hour(finance: DataFrame) -> DataFrame:
    return arg_max(finance, TIP_MEAN, HOUR)


def peak_duration_group(operations: DataFrame) -> DataFrame:
    return arg_max(operations, DURATION_MEAN, PASSENGERS)


def peak_distance_group(operations: DataFrame) -> DataFrame:
    return arg_max(operations, DISTANCE_MEAN, PASSENGERS)


def passenger_mode(operations: DataFrame) -> DataFrame:
    """The operations row with the most trips; ties go to the smallest passenger count."""
    return arg_max(operations, TRIPS, PASSENGERS)


def demand_order() -> list[Column]:
    """Busiest zone first; among equal counts zone ascending, the null zone last."""
    return [F.desc(TRIPS), F.asc_nulls_last(ZONE)]


def demand_ranking(demand: DataFrame) -> DataFrame:
    """Every demand row with its 1-based position in demand order, without gaps."""
    return number_rows(demand, demand_order(), "position").select(ZONE, TRIPS, "position")


def demand_top_n(demand: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the demand ranking (all rows when there are fewer)."""
    if n < 1:
        raise ValueError("n must be a positive integer")
    top = demand.orderBy(*demand_order()).limit(n)
    # At most n rows remain, so a window without partitioning is bounded by n.
    position = F.row_number().over(Window.orderBy(*demand_order())).cast("long")
    return top.select(ZONE, TRIPS, position.alias("position"))


def demand_zone_count(demand: DataFrame) -> DataFrame:
    """Number of demand rows; the null zone counts as one zone."""
    return demand.agg(F.count(F.lit(1)).alias("zones"))


def demand_total_trips(demand: DataFrame) -> DataFrame:
    """Sum of trips over all zones, 0 when there are none."""
    return demand.agg(F.coalesce(F.sum(TRIPS), F.lit(0)).cast("long").alias("total_trips"))


def demand_concentration(demand: DataFrame, n: int = 20) -> DataFrame:
    """Trips in the ``n`` busiest zones and their percentage of all trips, as one row."""
    top = demand_top_n(demand, n).agg(F.coalesce(F.sum(TRIPS), F.lit(0)).cast("long"))
    totals = demand_total_trips(demand)
    pct = percent(F.col("top_trips"), F.col("total_trips"))
    return (
        totals.select(F.lit(n).cast("int").alias("n"), top.scalar().alias("top_trips"), "total_trips")
        .withColumn("pct", pct)
        .withColumn("pct_text", F.concat(fixed_text("pct", 1), F.lit("%")))
    )


def passenger_share(operations: DataFrame) -> DataFrame:
    """Trips and percentage of all trips per passenger count truncated to a whole number."""
    by_label = operations.groupBy(whole_label(PASSENGERS).alias("label")).agg(F.sum(TRIPS).alias("trips"))
    total = operations.agg(F.sum(TRIPS))
    return by_label.withColumn("pct", percent(F.col("trips"), total.scalar()))


# Reference SQL (DuckDB) for the report arithmetic.
def _arg_max_sql(source: str, measure: str, key: str) -> str:
    return (
        f"SELECT * FROM ({source}) WHERE {measure} IS NOT NULL AND NOT isnan({measure}) "
        f"ORDER BY {measure} DESC, {key} ASC NULLS LAST LIMIT 1"
    )


PEAK_REVENUE_HOUR_SQL = _arg_max_sql(KPI_FINANCE_SQL, REVENUE_TOTAL, HOUR)
PEAK_VOLUME_HOUR_SQL = (
    f"SELECT * FROM ({KPI_FINANCE_SQL}) ORDER BY {TRIPS} DESC, {HOUR} ASC NULLS LAST LIMIT 1"
)
PEAK_TIP_HOUR_SQL = _arg_max_sql(KPI_FINANCE_SQL, TIP_MEAN, HOUR)
PEAK_DURATION_GROUP_SQL = _arg_max_sql(KPI_OPERATIONS_SQL, DURATION_MEAN, PASSENGERS)
PEAK_DISTANCE_GROUP_SQL = _arg_max_sql(KPI_OPERATIONS_SQL, DISTANCE_MEAN, PASSENGERS)
PASSENGER_MODE_SQL = (
    f"SELECT * FROM ({KPI_OPERATIONS_SQL}) ORDER BY {TRIPS} DESC, {PASSENGERS} ASC NULLS LAST LIMIT 1"
)

DEMAND_RANKING_SQL = (
    f"SELECT {ZONE}, {TRIPS}, row_number() OVER (ORDER BY {TRIPS} DESC, {ZONE} ASC NULLS LAST) AS position "
    f"FROM ({KPI_DEMAND_SQL})"
)
DEMAND_TOP_N_SQL = f"SELECT * FROM ({DEMAND_RANKING_SQL}) WHERE position <= 20"
DEMAND_ZONE_COUNT_SQL = f"SELECT count(*) AS zones FROM ({KPI_DEMAND_SQL})"
DEMAND_TOTAL_TRIPS_SQL = f"SELECT CAST(coalesce(sum({TRIPS}), 0) AS BIGINT) AS total_trips FROM ({KPI_DEMAND_SQL})"
DEMAND_CONCENTRATION_SQL = (
    f"WITH r AS ({DEMAND_RANKING_SQL}), t AS (SELECT CAST(coalesce(sum({TRIPS}) FILTER (WHERE position <= 20), 0) "
    f"AS BIGINT) AS top_trips, CAST(coalesce(sum({TRIPS}), 0) AS BIGINT) AS total_trips FROM r) "
    "SELECT CAST(20 AS INTEGER) AS n, top_trips, total_trips, "
    "CASE WHEN total_trips = 0 THEN NULL ELSE CAST(top_trips AS DOUBLE) * 100 / total_trips END AS pct, "
    "CASE WHEN total_trips = 0 THEN NULL ELSE printf('%.1f', CAST(top_trips AS DOUBLE) * 100 / total_trips) || '%' END "
    "AS pct_text "
    "FROM t"
)
PASSENGER_SHARE_SQL = (
    f"WITH o AS ({KPI_OPERATIONS_SQL}) SELECT TRY_CAST(trunc({PASSENGERS}) AS INTEGER) AS label, "
    f"CAST(sum({TRIPS}) AS BIGINT) AS trips, "
    f"CAST(sum({TRIPS}) AS DOUBLE) * 100 / (SELECT CAST(sum({TRIPS}) AS DOUBLE) FROM o) AS pct "
    "FROM o GROUP BY 1"
)
