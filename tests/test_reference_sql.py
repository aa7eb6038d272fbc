"""Every query with reference SQL returns the same rows as DuckDB running that SQL.

Runs on the smallest scale and on the odd tables (nulls, repeats, junk
times). Means rounded to cents are computed exactly, so they match to the
last digit, exact half cents included; those queries are also checked on
the larger sf0.01 tables, where half-cent ties occur.
"""

from __future__ import annotations

import pytest

from compare import diff_rows
from taxilake import queries
from taxilake.operators import cleaning, demand_patterns, kpis, quality, ranking, reports
from taxilake.plans import refresh
from taxilake.sources import gold_csv, landing

REFERENCE_SQL = {
    "filter_passengers": cleaning.FILTER_PASSENGERS_SQL,
    "filter_distance": cleaning.FILTER_DISTANCE_SQL,
    "normalize_timestamps": cleaning.NORMALIZE_TIMESTAMPS_SQL,
    "trip_duration": cleaning.TRIP_DURATION_SQL,
    "filter_duration": cleaning.FILTER_DURATION_SQL,
    "silver_clean": cleaning.SILVER_CLEAN_SQL,
    "pickup_hour": cleaning.PICKUP_HOUR_SQL,
    "quality_summary": quality.QUALITY_SUMMARY_SQL,
    "silver_gate": quality.SILVER_GATE_SQL,
    "discard_reasons": quality.DISCARD_REASONS_SQL,
    "bronze_null_profile": quality.BRONZE_NULL_PROFILE_SQL,
    "discard_quarantine": refresh.DISCARD_QUARANTINE_SQL,
    "duplicate_trip_report": quality.DUPLICATE_TRIP_REPORT_SQL,
    "kpi_finance": kpis.KPI_FINANCE_SQL,
    "kpi_operations": kpis.KPI_OPERATIONS_SQL,
    "kpi_demand": kpis.KPI_DEMAND_SQL,
    "finance_by_date_hour": kpis.FINANCE_BY_DATE_HOUR_SQL,
    "finance_with_total": kpis.FINANCE_WITH_TOTAL_SQL,
    "route_demand": kpis.ROUTE_DEMAND_SQL,
    "zone_hour_pivot": kpis.ZONE_HOUR_PIVOT_SQL,
    "duration_percentiles": kpis.DURATION_PERCENTILES_SQL,
    "distance_per_passenger": kpis.DISTANCE_PER_PASSENGER_SQL,
    "passenger_duration_corr": kpis.PASSENGER_DURATION_CORR_SQL,
    "pickup_month_outliers": kpis.PICKUP_MONTH_OUTLIERS_SQL,
    "top_zones_per_hour": kpis.TOP_ZONES_PER_HOUR_SQL,
    "demand_by_borough": kpis.DEMAND_BY_BOROUGH_SQL,
    "peak_revenue_hour": ranking.PEAK_REVENUE_HOUR_SQL,
    "peak_volume_hour": ranking.PEAK_VOLUME_HOUR_SQL,
    "peak_tip_hour": ranking.PEAK_TIP_HOUR_SQL,
    "peak_duration_group": ranking.PEAK_DURATION_GROUP_SQL,
    "peak_distance_group": ranking.PEAK_DISTANCE_GROUP_SQL,
    "passenger_mode": ranking.PASSENGER_MODE_SQL,
    "passenger_share": ranking.PASSENGER_SHARE_SQL,
    "demand_ranking": ranking.DEMAND_RANKING_SQL,
    "demand_top_n": ranking.DEMAND_TOP_N_SQL,
    "demand_zone_count": ranking.DEMAND_ZONE_COUNT_SQL,
    "demand_total_trips": ranking.DEMAND_TOTAL_TRIPS_SQL,
    "demand_concentration": ranking.DEMAND_CONCENTRATION_SQL,
    "headline_metrics": reports.HEADLINE_METRICS_SQL,
    "chart_series": reports.CHART_SERIES_SQL,
    "forecast_holdout_error": demand_patterns.FORECAST_HOLDOUT_ERROR_SQL,
    "gold_refresh": refresh.GOLD_REFRESH_SQL,
    "lakehouse_refresh": refresh.LAKEHOUSE_REFRESH_SQL,
    "dashboard_refresh": refresh.DASHBOARD_REFRESH_SQL,
    "stored_gold_dashboard": reports.HEADLINE_METRICS_SQL,
    "layer_row_counts": refresh.LAKEHOUSE_REFRESH_SQL,
    "gold_csv_roundtrip": kpis.KPI_DEMAND_SQL,
    "gold_csv_multipart": gold_csv.GOLD_CSV_MULTIPART_SQL,
    "csv_repeated_headers": gold_csv.CSV_REPEATED_HEADERS_SQL,
    "gold_gate": gold_csv.GOLD_GATE_SQL,
    "gold_preview": gold_csv.GOLD_PREVIEW_SQL,
    "landing_size_audit": landing.LANDING_SIZE_AUDIT_SQL,
    "bronze_landing": landing.BRONZE_LANDING_SQL,
    "layer_inventory": landing.LAYER_INVENTORY_SQL,
    "zone_month_change": kpis.ZONE_MONTH_CHANGE_SQL,
}

# Queries whose values are means rounded to 2 decimals.
ROUNDED_MEANS = {"finance_by_date_hour", "kpi_finance", "kpi_operations", "finance_with_total"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, duck, data_root, scale, name):
    folder = data_root / scale
    got = [tuple(r) for r in getattr(queries, name)(spark, str(folder)).collect()]
    want = duck(folder).execute(REFERENCE_SQL[name]).fetchall()
    assert diff_rows(got, want, rel=1e-9, abs_tol=1e-9) == []


@pytest.mark.parametrize("name", sorted(ROUNDED_MEANS))
def test_rounded_means_match_reference_sql_on_larger_tables(spark, duck, data_root, name):
    folder = data_root / "sf0.01"
    got = [tuple(r) for r in getattr(queries, name)(spark, str(folder)).collect()]
    want = duck(folder).execute(REFERENCE_SQL[name]).fetchall()
    assert diff_rows(got, want, rel=1e-9, abs_tol=1e-9) == []


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_columns_match_reference_sql(spark, duck, data_root, name):
    folder = data_root / "sf0.001"
    got = getattr(queries, name)(spark, str(folder)).columns
    want = [d[0] for d in duck(folder).execute(f"SELECT * FROM ({REFERENCE_SQL[name]}) LIMIT 0").description]
    assert [c.lower() for c in got] == [c.lower() for c in want]
