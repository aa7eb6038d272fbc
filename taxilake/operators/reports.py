"""Dashboard report tables: the eight headline cards and the chart series in long form.

Both take the three KPI tables as DataFrames, so the same code serves KPIs
computed from trips and KPIs read back from exported CSV folders. The result
is a plain table any front end can render; row order carries no meaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.functions.numbers import fixed_text, grouped_text, money_text, whole_label
from taxilake.operators.kpis import KPI_DEMAND_SQL, KPI_FINANCE_SQL, KPI_OPERATIONS_SQL
from taxilake.operators.ordering import number_rows
from taxilake.operators.ranking import (
    arg_max,
    demand_concentration,
    demand_top_n,
    demand_total_trips,
    demand_zone_count,
    passenger_share,
)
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

CARD_COLUMNS = ("metric", "label", "value", "display")


def _card(rows: DataFrame, metric: str, label: Column, value: Column, display) -> DataFrame:
    v = value.cast("double")
    return rows.select(
        F.lit(metric).alias("metric"),
        label.cast("string").alias("label"),
        v.alias("value"),
        display(v).alias("display"),
    )


def _hour_label() -> Column:
    return F.concat(F.col(HOUR).cast("string"), F.lit("h"))


def _passenger_label() -> Column:
    return F.concat(whole_label(PASSENGERS).cast("string"), F.lit(" pasajeros"))


def headline_metrics(finance: DataFrame, operations: DataFrame, demand: DataFrame, n: int = 20) -> DataFrame:
    """Eight cards: metric, label, value and display text.

    A card whose source row is missing (for example no usable tip) has no row.
    Display text rounds the exact value half to even, as Python's format does.
    """
    null_label = F.lit(None).cast("string")
    cards = [
        _card(arg_max(finance, REVENUE_TOTAL, HOUR), "peak_revenue_hour", _hour_label(), F.col(REVENUE_TOTAL),
              lambda v: money_text(v, 0)),
        _card(arg_max(finance, TRIPS, HOUR), "peak_volume_hour", _hour_label(), F.col(TRIPS),
              lambda v: grouped_text(v, 0)),
        _card(arg_max(finance, TIP_MEAN, HOUR), "best_tip_hour", _hour_label(), F.col(TIP_MEAN),
              lambda v: F.concat(F.lit("$"), fixed_text(v, 2))),
        _card(arg_max(operations, DURATION_MEAN, PASSENGERS), "longest_duration_group", _passenger_label(),
              F.col(DURATION_MEAN), lambda v: F.concat(fixed_text(v, 1), F.lit(" min"))),
        _card(arg_max(operations, DISTANCE_MEAN, PASSENGERS), "farthest_distance_group", _passenger_label(),
              F.col(DISTANCE_MEAN), lambda v: F.concat(fixed_text(v, 2), F.lit(" km"))),
        _card(demand_zone_count(demand), "active_zones", null_label, F.col("zones"),
              lambda v: v.cast("long").cast("string")),
        _card(demand_total_trips(demand), "total_trips", null_label, F.col("total_trips"),
              lambda v: grouped_text(v, 0)),
        _card(demand_concentration(demand, n), "top_n_share", null_label, F.col("pct"),
              lambda v: F.concat(fixed_text(v, 1), F.lit("%"))),
    ]
    out = cards[0]
    for c in cards[1:]:
        out = out.unionByName(c)
    return out


SERIES_COLUMNS = ("chart", "series", "label", "position", "value")


def _series(rows: DataFrame, chart: str, series: str, label: Column, position: Column, value: str) -> DataFrame:
    return rows.select(
        F.lit(chart).alias("chart"),
        F.lit(series).alias("series"),
        label.cast("string").alias("label"),
        position.cast("long").alias("position"),
        F.col(value).cast("double").alias("value"),
    )


def chart_series(finance: DataFrame, operations: DataFrame, demand: DataFrame, n: int = 20) -> DataFrame:
    """Data behind the five dashboard charts as (chart, series, label, position, value).

    Finance series are positioned by hour; operations by the rank of the
    passenger count; passenger shares by the rank of their label; top zones
    by their demand position.
    """
    hour_label, hour_pos = F.col(HOUR).cast("string"), F.col(HOUR)
    ops_ranked = number_rows(operations, [F.asc_nulls_last(PASSENGERS)], "_pos")
    shares_ranked = number_rows(passenger_share(operations), [F.asc_nulls_last("label")], "_pos")
    top = demand_top_n(demand, n)
    parts = [
        _series(finance, "finance_by_hour", REVENUE_TOTAL, hour_label, hour_pos, REVENUE_TOTAL),
        _series(finance, "finance_by_hour", TIP_MEAN, hour_label, hour_pos, TIP_MEAN),
        _series(finance, "trips_by_hour", TRIPS, hour_label, hour_pos, TRIPS),
        _series(ops_ranked, "operations_by_passengers", DURATION_MEAN, whole_label(PASSENGERS), F.col("_pos"),
                DURATION_MEAN),
        _series(ops_ranked, "operations_by_passengers", DISTANCE_MEAN, whole_label(PASSENGERS), F.col("_pos"),
                DISTANCE_MEAN),
        _series(shares_ranked, "passenger_share", "pct", F.col("label"), F.col("_pos"), "pct"),
        _series(top, "top_zones", TRIPS, F.col(ZONE), F.col("position"), TRIPS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the two report tables.
def _arg_max_rows(source: str, measure: str, key: str) -> str:
    return (
        f"(SELECT * FROM {source} WHERE {measure} IS NOT NULL AND NOT isnan({measure}) "
        f"ORDER BY {measure} DESC, {key} ASC NULLS LAST LIMIT 1)"
    )


def kpi_views_sql(finance_sql: str, operations_sql: str, demand_sql: str) -> str:
    """WITH clause naming the three KPI tables f, o, d and the ranked demand r."""
    return (
        f"WITH f AS ({finance_sql}), o AS ({operations_sql}), d AS ({demand_sql}), "
        f"r AS (SELECT *, row_number() OVER (ORDER BY {TRIPS} DESC, {ZONE} ASC NULLS LAST) AS position FROM d) "
    )


_KPI_VIEWS_SQL = kpi_views_sql(KPI_FINANCE_SQL, KPI_OPERATIONS_SQL, KPI_DEMAND_SQL)


def headline_metrics_sql(views_sql: str) -> str:
    """The eight cards over the KPI views f, o, d and r."""
    return (
        views_sql
        + f"SELECT 'peak_revenue_hour' AS metric, CAST({HOUR} AS VARCHAR) || 'h' AS label, "
        f"CAST({REVENUE_TOTAL} AS DOUBLE) AS value, '$' || format('{{:,.0f}}', {REVENUE_TOTAL}) AS display "
        f"FROM {_arg_max_rows('f', REVENUE_TOTAL, HOUR)} "
        f"UNION ALL SELECT 'peak_volume_hour', CAST({HOUR} AS VARCHAR) || 'h', CAST({TRIPS} AS DOUBLE), "
        f"format('{{:,.0f}}', CAST({TRIPS} AS DOUBLE)) FROM {_arg_max_rows('f', TRIPS, HOUR)} "
        f"UNION ALL SELECT 'best_tip_hour', CAST({HOUR} AS VARCHAR) || 'h', {TIP_MEAN}, "
        f"'$' || printf('%.2f', {TIP_MEAN}) FROM {_arg_max_rows('f', TIP_MEAN, HOUR)} "
        f"UNION ALL SELECT 'longest_duration_group', CAST(TRY_CAST(trunc({PASSENGERS}) AS INTEGER) AS VARCHAR) "
        f"|| ' pasajeros', {DURATION_MEAN}, printf('%.1f', {DURATION_MEAN}) || ' min' "
        f"FROM {_arg_max_rows('o', DURATION_MEAN, PASSENGERS)} "
        f"UNION ALL SELECT 'farthest_distance_group', CAST(TRY_CAST(trunc({PASSENGERS}) AS INTEGER) AS VARCHAR) "
        f"|| ' pasajeros', {DISTANCE_MEAN}, printf('%.2f', {DISTANCE_MEAN}) || ' km' "
        f"FROM {_arg_max_rows('o', DISTANCE_MEAN, PASSENGERS)} "
        "UNION ALL SELECT 'active_zones', NULL, CAST(count(*) AS DOUBLE), CAST(count(*) AS VARCHAR) FROM d "
        f"UNION ALL SELECT 'total_trips', NULL, CAST(coalesce(sum({TRIPS}), 0) AS DOUBLE), "
        f"format('{{:,.0f}}', CAST(coalesce(sum({TRIPS}), 0) AS DOUBLE)) FROM d "
        f"UNION ALL SELECT 'top_n_share', NULL, v, printf('%.1f', v) || '%' FROM (SELECT "
        f"CASE WHEN coalesce(sum({TRIPS}), 0) = 0 THEN NULL ELSE "
        f"CAST(coalesce(sum({TRIPS}) FILTER (WHERE position <= 20), 0) AS DOUBLE) * 100 / sum({TRIPS}) END AS v FROM r)"
    )


HEADLINE_METRICS_SQL = headline_metrics_sql(_KPI_VIEWS_SQL)

CHART_SERIES_SQL = (
    _KPI_VIEWS_SQL
    + ", s AS (SELECT TRY_CAST(trunc(" + PASSENGERS + ") AS INTEGER) AS label, "
    f"CAST(sum({TRIPS}) AS DOUBLE) * 100 / (SELECT CAST(sum({TRIPS}) AS DOUBLE) FROM o) AS pct FROM o GROUP BY 1) "
    f"SELECT 'finance_by_hour' AS chart, '{REVENUE_TOTAL}' AS series, CAST({HOUR} AS VARCHAR) AS label, "
    f"CAST({HOUR} AS BIGINT) AS position, CAST({REVENUE_TOTAL} AS DOUBLE) AS value FROM f "
    f"UNION ALL SELECT 'finance_by_hour', '{TIP_MEAN}', CAST({HOUR} AS VARCHAR), {HOUR}, {TIP_MEAN} FROM f "
    f"UNION ALL SELECT 'trips_by_hour', '{TRIPS}', CAST({HOUR} AS VARCHAR), {HOUR}, {TRIPS} FROM f "
    f"UNION ALL SELECT 'operations_by_passengers', '{DURATION_MEAN}', "
    f"CAST(TRY_CAST(trunc({PASSENGERS}) AS INTEGER) AS VARCHAR), "
    f"row_number() OVER (ORDER BY {PASSENGERS} ASC NULLS LAST), {DURATION_MEAN} FROM o "
    f"UNION ALL SELECT 'operations_by_passengers', '{DISTANCE_MEAN}', "
    f"CAST(TRY_CAST(trunc({PASSENGERS}) AS INTEGER) AS VARCHAR), "
    f"row_number() OVER (ORDER BY {PASSENGERS} ASC NULLS LAST), {DISTANCE_MEAN} FROM o "
    "UNION ALL SELECT 'passenger_share', 'pct', CAST(label AS VARCHAR), "
    "row_number() OVER (ORDER BY label ASC NULLS LAST), pct FROM s "
    f"UNION ALL SELECT 'top_zones', '{TRIPS}', CAST({ZONE} AS VARCHAR), position, {TRIPS} FROM r "
    "WHERE position <= 20"
)
