"""Named queries over a folder of input tables, one function per query.

Each function takes a SparkSession and the folder holding the input tables
(``taxi_trips.parquet``, ``taxi_zones.parquet``, ``landing_manifest.parquet``,
``kpi_csv_lines.parquet``) and returns a DataFrame. They are thin: they read
the tables, call the operators in ``taxilake.operators``, ``taxilake.sources``,
``taxilake.plans`` and ``taxilake.streaming``, and pin the session time zone
to UTC, the zone the trip times are written in. Queries that write (jobs,
round trips, streams) write under a fresh folder inside the session's shared
checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.operators import cleaning, demand_patterns, flow_rank, kpis, quality, ranking, reports, sketches
from taxilake.plans import daily_forecast, lake_states, refresh
from taxilake.schemas import DEMAND_KPI, SILVER_SCHEMA
from taxilake.session import checkpoint_root, fresh_folder, use_utc
from taxilake.sources import bronze as bronze_source
from taxilake.sources import gold_csv, landing


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def trips(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return bronze_source.read_trips(spark, f"{folder.rstrip('/')}/taxi_trips.parquet")


def silver(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_trips(trips(spark, folder))


# Cleaning steps.
def filter_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.filter_passengers(trips(spark, folder))


def filter_distance(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.filter_distance(trips(spark, folder))


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalize_timestamps(trips(spark, folder))


def trip_duration(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.add_trip_duration(cleaning.normalize_timestamps(trips(spark, folder)))


def filter_duration(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.filter_duration(trip_duration(spark, folder))


def silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    return silver(spark, folder)


def pickup_hour(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.add_pickup_hour(silver(spark, folder))


# Quality accounting.
def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_summary(trips(spark, folder))


def silver_gate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.silver_gate(trips(spark, folder))


def discard_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return quality.discard_reasons(trips(spark, folder))


def bronze_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.bronze_null_profile(trips(spark, folder))


def duplicate_trip_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_trip_report(trips(spark, folder))


def bronze_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_source.bronze_schema_check(spark, trips(spark, folder))


# KPIs.
def kpi_finance(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_finance(silver(spark, folder))


def kpi_operations(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_operations(silver(spark, folder))


def kpi_demand(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_demand(silver(spark, folder))


def finance_by_date_hour(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.finance_by_date_hour(silver(spark, folder))


def finance_with_total(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.finance_with_total(silver(spark, folder))


def route_demand(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.route_demand(silver(spark, folder))


def zone_hour_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.zone_hour_pivot(silver(spark, folder))


def duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.duration_percentiles(silver(spark, folder))


def distance_per_passenger(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.distance_per_passenger(silver(spark, folder))


def passenger_duration_corr(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.passenger_duration_corr(silver(spark, folder))


def pickup_month_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.pickup_month_outliers(silver(spark, folder))


def top_zones_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.top_zones_per_hour(silver(spark, folder))


def demand_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.demand_by_borough(silver(spark, folder), table(spark, folder, "taxi_zones"))


# Rankings and dashboard arithmetic over the KPIs.
def _finance(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_finance(silver(spark, folder))


def _operations(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_operations(silver(spark, folder))


def _demand(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_demand(silver(spark, folder))


def peak_revenue_hour(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.peak_revenue_hour(_finance(spark, folder))


def peak_volume_hour(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.peak_volume_hour(_finance(spark, folder))


def peak_tip_hour(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.peak_tip_hour(_finance(spark, folder))


def peak_duration_group(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.peak_duration_group(_operations(spark, folder))


def peak_distance_group(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.peak_distance_group(_operations(spark, folder))


def passenger_mode(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.passenger_mode(_operations(spark, folder))


def passenger_share(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.passenger_share(_operations(spark, folder))


def demand_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.demand_ranking(_demand(spark, folder))


def demand_top_n(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.demand_top_n(_demand(spark, folder), 20)


def demand_zone_count(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.demand_zone_count(_demand(spark, folder))


def demand_total_trips(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.demand_total_trips(_demand(spark, folder))


def demand_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.demand_concentration(_demand(spark, folder), 20)


def _kpis_once(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    # The dashboard tables read each KPI several times, and each reader prunes the
    # grouping-sets aggregate differently, so the plans share no shuffle. The
    # combined KPI result (hours + passenger counts + zones rows) is checkpointed
    # to the shared folder instead: Silver is scanned once.
    checkpoint_root(spark)
    return kpis.kpi_tables(silver(spark, folder), materialize=lambda df: df.checkpoint(eager=True))


def headline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    k = _kpis_once(spark, folder)
    return reports.headline_metrics(k["kpi_financiero"], k["kpi_operativo"], k["kpi_demanda"], 20)


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    k = _kpis_once(spark, folder)
    return reports.chart_series(k["kpi_financiero"], k["kpi_operativo"], k["kpi_demanda"], 20)


# Jobs, storage round trips and landing. Each writes under a fresh folder in
# the session's shared checkpoint folder.
def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.gold_refresh(spark, silver(spark, folder), f"{fresh_folder(spark, 'gold')}/gold")


def lakehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.lakehouse_refresh(spark, trips(spark, folder), fresh_folder(spark, "lakehouse"))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.dashboard_metrics_from_lines(spark, table(spark, folder, "kpi_csv_lines"), 20)


def discard_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Discarded Bronze rows tagged with their first failing rule, written to a quarantine folder and read back."""
    root, bronze = f"{fresh_folder(spark, 'lakehouse')}/silver", trips(spark, folder)
    refresh.silver_refresh(bronze, f"{root}/taxis_limpio")
    refresh.write_quarantine(bronze, f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def stored_gold_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The eight dashboard metrics, from the Gold folders that a refresh of the lake has stored."""
    root = fresh_folder(spark, "lakehouse")
    refresh.lakehouse_refresh(spark, trips(spark, folder), root)
    return refresh.dashboard_metrics_from_folders(spark, f"{root}/gold", 20)


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each stored layer, read from storage after one refresh of the lake."""
    root, bronze = fresh_folder(spark, "lakehouse"), trips(spark, folder)
    refresh.lakehouse_refresh(spark, bronze, root)
    return refresh.layer_row_counts(spark, bronze, root)


def _stored_silver(spark: SparkSession, folder: str) -> str:
    """Folder of a freshly written Silver; an empty Silver if no trip is clean."""
    path = f"{fresh_folder(spark, 'silver')}/taxis_limpio"
    if not refresh.silver_refresh(trips(spark, folder), path).written:
        _empty(spark, SILVER_SCHEMA).write.parquet(path)
    return path


def gold_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_folder(spark, "gold_roundtrip")
    tables = kpis.kpi_tables(silver(spark, folder), materialize=lambda df: df.checkpoint(eager=True))
    back = {}
    for name, kpi in tables.items():
        path = f"{root}/{name}"
        gold_csv.write_kpi_csv(kpi, path, name)
        back[name] = gold_csv.read_kpi_csv(spark, path, name)
        gold_csv.assert_same_rows(kpi, back[name], name)
    return back[DEMAND_KPI]


def gold_csv_multipart(spark: SparkSession, folder: str) -> DataFrame:
    return gold_csv.parse_kpi_lines(table(spark, folder, "kpi_csv_lines"))


def csv_repeated_headers(spark: SparkSession, folder: str) -> DataFrame:
    return gold_csv.repeated_header_cleanup(table(spark, folder, "kpi_csv_lines"))


def gold_gate(spark: SparkSession, folder: str) -> DataFrame:
    return gold_csv.gold_gate(gold_csv.parse_kpi_lines(table(spark, folder, "kpi_csv_lines")))


def gold_preview(spark: SparkSession, folder: str) -> DataFrame:
    return gold_csv.gold_preview(gold_csv.parse_kpi_lines(table(spark, folder, "kpi_csv_lines"), keep_text=True), 5)


def landing_size_audit(spark: SparkSession, folder: str) -> DataFrame:
    return landing.size_audit(table(spark, folder, "landing_manifest"))


def _land(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    root = fresh_folder(spark, "landing")
    held = landing.land(spark, table(spark, folder, "landing_manifest"), f"{root}/bronze", f"{root}/receipts")
    return root, held


def bronze_landing(spark: SparkSession, folder: str) -> DataFrame:
    return _land(spark, folder)[1]


def layer_inventory(spark: SparkSession, folder: str) -> DataFrame:
    root, _ = _land(spark, folder)
    return landing.list_files(spark, f"{root}/bronze", "bronze")


# Approximate aggregates.
def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_duration_quantiles(silver(spark, folder))


def approx_route_count(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_route_count(silver(spark, folder))


def approx_top_zones(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_zones(silver(spark, folder))


def approx_zones_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_zones_per_hour(silver(spark, folder))


def stored_demand_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct routes in every range of days of the month, from the daily sketches as stored."""
    path = f"{fresh_folder(spark, 'sketches')}/routes"
    sketches.store_route_sketches(silver(spark, folder), path)
    return sketches.routes_by_range(spark, path)


# Network, learning and demand-pattern jobs.
def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    return flow_rank.zone_flow_rank(silver(spark, folder))


def zone_demand_clusters(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return demand_patterns.zone_demand_clusters(silver(spark, folder))


def hourly_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return demand_patterns.hourly_demand_forecast(silver(spark, folder))


def forecast_holdout_error(spark: SparkSession, folder: str) -> DataFrame:
    return demand_patterns.forecast_holdout_error(silver(spark, folder))


# A lake over several deliveries.
def next_trips(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return bronze_source.read_trips(spark, f"{folder.rstrip('/')}/taxi_trips_next.parquet")


def next_month_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stored Gold after the next month's delivery joined a lake that held the first."""
    lake = fresh_folder(spark, "months")
    lake_states.replace_all(trips(spark, folder), lake)
    lake_states.add_delivery(next_trips(spark, folder), lake)
    return lake_states.gold_rows(spark, lake)


def lake_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Stored layers after a refresh, after a second one that replaced them, and after the return to the first."""
    lake = fresh_folder(spark, "rollback")
    lake_states.replace_all(trips(spark, folder), lake)
    former, first = lake_states.current_state(spark, lake), lake_states.stored_layers(spark, lake)
    lake_states.replace_all(next_trips(spark, folder), lake)
    second = lake_states.stored_layers(spark, lake)
    lake_states.go_back(spark, lake, former)
    third = lake_states.stored_layers(spark, lake)
    stages = [t.select(F.lit(n).alias("stage"), "*") for n, t in enumerate((first, second, third), start=1)]
    return stages[0].unionByName(stages[1]).unionByName(stages[2])


def zone_month_change(spark: SparkSession, folder: str) -> DataFrame:
    """Demand and revenue a day of each pickup zone in January 2023 and in the first week of February."""
    return kpis.zone_change(
        silver(spark, folder), ("2023-01-01", "2023-02-01"), cleaning.clean_trips(next_trips(spark, folder)), ("2023-02-01", "2023-02-08")
    )


def daily_forecast_run(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts for each day of the first week of February 2023, made from the days before and scored afterwards."""
    both = silver(spark, folder).unionByName(cleaning.clean_trips(next_trips(spark, folder)))
    return daily_forecast.run_days(both, fresh_folder(spark, "daily"), dt.date(2023, 2, 1), dt.date(2023, 2, 7))
