"""The batch jobs: Bronze to Silver, Silver to Gold, both end to end, and the dashboard refresh.

Execution shape, chosen for large inputs:

1. Silver: the gates need only whether Bronze has a row and whether any row
   is clean. The Bronze row count comes from Parquet footers (no column is
   read) and a one-row probe stops at the first clean trip, so the one full
   pass over Bronze is the write itself (REBALANCE by zone, skew split by
   adaptive execution); the clean count is read back from the written
   footers. Nothing is written when a gate stops the run, so the earlier
   Silver stays intact.
2. Gold reads the stored Silver, not the cleaning plan, so it can be rebuilt
   on its own. The three KPIs come from one GROUPING SETS scan whose small
   result is checkpointed to the shared checkpoint folder; the three CSV
   writes and their counts then never touch Silver again.
3. Every failure is re-raised naming the stage it happened in.
"""

from __future__ import annotations

import functools
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.operators.cleaning import SILVER_CLEAN_SQL, clean_trips
from taxilake.operators.kpis import KPI_DEMAND_SQL, KPI_FINANCE_SQL, KPI_OPERATIONS_SQL, kpi_tables
from taxilake.operators.quality import DISCARD_QUARANTINE_SQL as DISCARD_QUARANTINE_REFERENCE_SQL
from taxilake.operators.quality import discard_quarantine
from taxilake.operators.reports import headline_metrics, headline_metrics_sql, kpi_views_sql
from taxilake.schemas import DEMAND_KPI, FINANCE_KPI, KPI_FOLDERS, KPI_SCHEMAS, OPERATIONS_KPI, TRIPS
from taxilake.sources.bronze import require_trip_columns
from taxilake.sources.gold_csv import (
    GOLD_CSV_MULTIPART_SQL,
    GOLD_GATE_SQL,
    gold_gate,
    kpi_table,
    lines_from_folders,
    parse_kpi_lines,
    read_kpi_csv,
    write_kpi_csv,
)
from taxilake.sources.shared_files import is_stored
from taxilake.sources.silver_store import read_silver, write_silver

log = logging.getLogger("taxilake.plans")


class StageError(RuntimeError):
    """A job stage failed; the message names the stage."""


@dataclass(frozen=True)
class SilverRun:
    bronze_rows: int
    clean_rows: int
    written: bool
    reason: str | None

    @property
    def discarded_rows(self) -> int:
        return self.bronze_rows - self.clean_rows

    @property
    def discarded_pct(self) -> float:
        return self.discarded_rows * 100 / self.bronze_rows if self.bronze_rows else 0.0


def _stage(name: str, fn, *args):
    try:
        return fn(*args)
    except StageError:
        raise
    except Exception as exc:
        raise StageError(f"stage {name} failed: {exc}") from exc


def _stopped(run: SilverRun) -> SilverRun:
    log.warning("Silver not written: %s (bronze rows %d)", run.reason, run.bronze_rows)
    return run


def silver_refresh(bronze: DataFrame, silver_path: str) -> SilverRun:
    """Count, gate, clean and rewrite Silver partitioned by pickup zone.

    Stops before writing when Bronze is empty or no row is clean; otherwise
    Silver is replaced as a whole.
    """

    def run() -> SilverRun:
        require_trip_columns(bronze)
        bronze_rows = bronze.count()
        if bronze_rows == 0:
            return _stopped(SilverRun(0, 0, False, "empty_bronze"))
        cleaned = clean_trips(bronze)
        if cleaned.isEmpty():
            return _stopped(SilverRun(bronze_rows, 0, False, "no_clean_rows"))
        write_silver(cleaned, silver_path)
        result = SilverRun(bronze_rows, read_silver(bronze.sparkSession, silver_path).count(), True, None)
        log.info(
            "bronze rows %d, clean rows %d, discarded %d (%.1f%%)",
            result.bronze_rows,
            result.clean_rows,
            result.discarded_rows,
            result.discarded_pct,
        )
        return result

    return _stage("silver", run)


def gold_refresh(spark: SparkSession, silver: DataFrame, gold_path: str) -> DataFrame:
    """Compute and export the three KPI tables as CSV folders; return (kpi, rows) per table.

    Row counts are read back from the written folders.
    """

    def run() -> DataFrame:
        tables = kpi_tables(silver, materialize=lambda df: df.checkpoint(eager=True))
        counts = []
        for folder in KPI_FOLDERS:
            path = f"{gold_path.rstrip('/')}/{folder}"
            write_kpi_csv(tables[folder], path, folder)
            rows = read_kpi_csv(spark, path, folder).count()
            log.info("%s: %d rows", folder, rows)
            counts.append((folder, rows))
        return spark.createDataFrame(counts, "kpi string, rows bigint")

    return _stage("gold", run)


def lakehouse_refresh(spark: SparkSession, bronze: DataFrame, root: str) -> DataFrame:
    """Bronze to Silver, then Silver to Gold only if Silver was written; rows per layer.

    Silver goes to ``root/silver/taxis_limpio`` and Gold to ``root/gold``.
    A stopped run returns the 'bronze' row (and 'silver' 0 when Bronze had
    rows) and writes nothing.
    """
    base = root.rstrip("/")
    silver_path = f"{base}/silver/taxis_limpio"
    run = silver_refresh(bronze, silver_path)
    layers = [("bronze", run.bronze_rows)]
    if not run.written:
        if run.bronze_rows > 0:
            layers.append(("silver", 0))
        return spark.createDataFrame(layers, "layer string, rows bigint")
    stored = _stage("silver read-back", lambda: read_silver(spark, silver_path))
    layers.append(("silver", run.clean_rows))  # counted from the written Silver
    gold = gold_refresh(spark, stored, f"{base}/gold")
    layers.extend((row["kpi"], row["rows"]) for row in gold.collect())
    return spark.createDataFrame(layers, "layer string, rows bigint")


def dashboard_metrics_from_lines(spark: SparkSession, lines: DataFrame, n: int = 20) -> DataFrame:
    """Headline metrics from exported KPI lines, or no rows unless all three tables hold data."""
    parsed = parse_kpi_lines(lines).checkpoint(eager=True)
    gate = gold_gate(parsed).first()
    metrics = headline_metrics(
        kpi_table(parsed, FINANCE_KPI), kpi_table(parsed, OPERATIONS_KPI), kpi_table(parsed, DEMAND_KPI), n
    )
    if not gate["ready"]:
        log.warning("Gold not ready: %s", gate.asDict())
        return metrics.where(F.lit(False))
    return metrics


def dashboard_metrics_from_folders(spark: SparkSession, gold_path: str, n: int = 20) -> DataFrame:
    """Headline metrics from the Gold folders as stored, or no rows unless all three hold data."""
    if is_stored(spark, gold_path):
        lines = lines_from_folders(spark, gold_path)
    else:
        lines = spark.createDataFrame([], "path string, line_no bigint, line string")
    return dashboard_metrics_from_lines(spark, lines, n)


def layer_row_counts(spark: SparkSession, bronze: DataFrame, root: str) -> DataFrame:
    """(layer, rows) of Bronze and of the layers that ``lakehouse_refresh`` stored under ``root``; null if not stored."""
    base = root.rstrip("/")
    rows = [("bronze", bronze.count())]
    silver_path = f"{base}/silver/taxis_limpio"
    rows.append(("silver", read_silver(spark, silver_path).count() if is_stored(spark, silver_path) else None))
    for folder in KPI_FOLDERS:
        path = f"{base}/gold/{folder}"
        rows.append((folder, read_kpi_csv(spark, path, folder).count() if is_stored(spark, path) else None))
    return spark.createDataFrame(rows, "layer string, rows bigint")


def gold_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Which Gold tables under ``root`` still match the stored Silver, as a refresh that broke off leaves old and new ones side by side.

    One row per table: kpi, gold_trips (sum of its stored trip counts), silver_trips (rows of Silver) and current, true if
    the table has exactly the keys of its KPI over Silver, each once and with the same trip count. Null and NaN keys equal themselves. A
    count is null if its table or layer isn't stored. Only stored layers are read, Silver once, and none is changed.
    """
    base = root.rstrip("/")
    silver_path, paths = f"{base}/silver/taxis_limpio", {kpi: f"{base}/gold/{kpi}" for kpi in KPI_FOLDERS}
    key = {kpi: KPI_SCHEMAS[kpi].names[0] for kpi in KPI_FOLDERS}

    def counts(table: DataFrame, kpi: str, layer: str) -> DataFrame:
        # As text, hours, passenger counts and zones fit in one column; NaN stays apart from null.
        return table.select(F.lit(kpi).alias("kpi"), F.lit(layer).alias("layer"), F.col(key[kpi]).cast("string").alias("key"), F.col(TRIPS).alias("trips"))

    rows = []
    if is_stored(spark, silver_path):
        fresh = kpi_tables(read_silver(spark, silver_path), materialize=lambda df: df.checkpoint(eager=True))
        rows += [counts(table, kpi, "silver") for kpi, table in fresh.items()]
    rows += [counts(read_kpi_csv(spark, path, kpi), kpi, "gold") for kpi, path in paths.items() if is_stored(spark, path)]
    tables = spark.createDataFrame([(kpi,) for kpi in KPI_FOLDERS], "kpi string")
    if not rows:
        return tables.selectExpr("kpi", "CAST(NULL AS BIGINT) AS gold_trips", "CAST(NULL AS BIGINT) AS silver_trips", "false AS current")

    def of(layer: str, value: str) -> Column:
        return F.when(F.col("layer") == layer, F.col(value))

    by_key = functools.reduce(DataFrame.unionByName, rows).groupBy("kpi", "key").agg(
        F.count_if(F.col("layer") == "gold").alias("in_gold"),
        F.count_if(F.col("layer") == "silver").alias("in_silver"),
        F.sum(of("gold", "trips")).alias("gold"),
        F.sum(of("silver", "trips")).alias("silver"),
    )
    same = (F.col("in_gold") == 1) & (F.col("in_silver") == 1) & F.col("gold").eqNullSafe(F.col("silver"))
    found = by_key.groupBy("kpi").agg(F.sum("gold").alias("gold"), F.sum("silver").alias("silver"), F.every(same).alias("same"))

    def if_stored(paths: list[str], value: str) -> Column:
        stored = [kpi for kpi, path in zip(KPI_FOLDERS, paths) if is_stored(spark, path)]
        return F.when(F.col("kpi").isin(stored), F.coalesce(value, F.lit(0)))

    gold, silver = if_stored(list(paths.values()), "gold"), if_stored([silver_path] * len(KPI_FOLDERS), "silver")
    current = gold.isNotNull() & silver.isNotNull() & F.coalesce("same", F.lit(True))
    return tables.join(found, "kpi", "left").select("kpi", gold.alias("gold_trips"), silver.alias("silver_trips"), current.alias("current"))


def write_quarantine(bronze: DataFrame, path: str) -> None:
    """Write every discarded Bronze row, as delivered and tagged with its first failing rule, to ``path``.

    The quarantine sits beside Silver so discarded trips can be inspected;
    it is replaced as a whole, like Silver.
    """
    _stage("quarantine", lambda: discard_quarantine(bronze).write.mode("overwrite").parquet(path))


# Reference SQL (DuckDB) for what the jobs produce.
SILVER_REFRESH_SQL = SILVER_CLEAN_SQL

GOLD_REFRESH_SQL = (
    f"SELECT '{FINANCE_KPI}' AS kpi, count(*) AS rows FROM ({KPI_FINANCE_SQL}) "
    f"UNION ALL SELECT '{OPERATIONS_KPI}', count(*) FROM ({KPI_OPERATIONS_SQL}) "
    f"UNION ALL SELECT '{DEMAND_KPI}', count(*) FROM ({KPI_DEMAND_SQL})"
)

LAKEHOUSE_REFRESH_SQL = (
    "SELECT 'bronze' AS layer, count(*) AS rows FROM taxi_trips "
    f"UNION ALL SELECT 'silver', count(*) FROM ({SILVER_CLEAN_SQL}) "
    f"UNION ALL SELECT kpi, rows FROM ({GOLD_REFRESH_SQL}) WHERE (SELECT count(*) FROM ({SILVER_CLEAN_SQL})) > 0"
)

_PARSED_FINANCE_SQL = f"SELECT hora, ingreso_total, propina_promedio, total_viajes FROM ({GOLD_CSV_MULTIPART_SQL}) WHERE kpi = '{FINANCE_KPI}'"
_PARSED_OPERATIONS_SQL = (
    "SELECT passenger_count, duracion_promedio_min, distancia_promedio_km, total_viajes "
    f"FROM ({GOLD_CSV_MULTIPART_SQL}) WHERE kpi = '{OPERATIONS_KPI}'"
)
_PARSED_DEMAND_SQL = f"SELECT PULocationID, total_viajes FROM ({GOLD_CSV_MULTIPART_SQL}) WHERE kpi = '{DEMAND_KPI}'"

DASHBOARD_REFRESH_SQL = (
    "SELECT * FROM ("
    + headline_metrics_sql(kpi_views_sql(_PARSED_FINANCE_SQL, _PARSED_OPERATIONS_SQL, _PARSED_DEMAND_SQL))
    + f") WHERE (SELECT ready FROM ({GOLD_GATE_SQL}))"
)

DISCARD_QUARANTINE_SQL = DISCARD_QUARANTINE_REFERENCE_SQL
