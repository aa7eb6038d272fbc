"""A lake whose Silver and Gold are switched together, can grow by a delivery, and can go back to a former state.

Every load writes a folder of its own. A state is a small record of the folders that make up the lake: Silver's parts,
the three Gold tables, the sums that Gold comes from, and the deliveries that were loaded. It becomes valid in one step
(:mod:`taxilake.sources.versions`), so a reader never meets layers of two loads, and a load that breaks off changes nothing.

Gold's means can't be brought up to date from rounded figures. So each state keeps their sums and counts per key, a few
hundred rows, and a new delivery only adds its own: the earlier trips are not read again.

Former states stay on storage, so that the lake can return to them. There is one writer at a time; a second one fails.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from taxilake.functions.numbers import exact_sum, round2
from taxilake.operators.cleaning import add_pickup_hour, clean_trips
from taxilake.operators.kpis import CENTS, SECONDS
from taxilake.plans.refresh import lakehouse_refresh
from taxilake.schemas import (
    DEMAND_KPI,
    DISTANCE,
    DISTANCE_MEAN,
    DURATION,
    DURATION_MEAN,
    FINANCE_KPI,
    HOUR,
    KPI_FOLDERS,
    KPI_SCHEMAS,
    OPERATIONS_KPI,
    PASSENGERS,
    REVENUE_TOTAL,
    SILVER_SCHEMA,
    TIP,
    TIP_MEAN,
    TOTAL,
    TRIPS,
    ZONE,
)
from taxilake.sources.bronze import require_trip_columns
from taxilake.sources.gold_csv import read_kpi_csv, write_kpi_csv
from taxilake.sources.shared_files import is_stored
from taxilake.sources.silver_store import read_silver, write_silver
from taxilake.sources.versions import commit, latest_version, next_version

#: One row for each stored part: its layer, its path within the lake (a delivery's digest) and its rows.
STATE_SCHEMA = "layer string, path string, rows bigint"
SILVER, SUMS, DELIVERY = "silver", "sums", "delivery"
KEYS = {FINANCE_KPI: HOUR, OPERATIONS_KPI: PASSENGERS, DEMAND_KPI: ZONE}
_MEANS = {TIP: CENTS, DURATION: SECONDS, DISTANCE: CENTS}


def _states(root: str) -> str:
    return f"{root.rstrip('/')}/_states"


def current_state(spark: SparkSession, root: str) -> str | None:
    """Name of the valid state, to go back to later; None for an empty lake."""
    return latest_version(spark, _states(root))


def _parts(spark: SparkSession, state: str | None) -> list[Row]:
    """A state's record: a row for each load and a few more."""
    return sorted(spark.read.schema(STATE_SCHEMA).parquet(state).collect()) if state else []


def _publish(spark: SparkSession, root: str, parts: list[Row | tuple], replaced: str | None) -> None:
    target = next_version(spark, _states(root))
    spark.createDataFrame(parts, STATE_SCHEMA).coalesce(1).write.parquet(target)
    if current_state(spark, root) != replaced:
        raise RuntimeError("the lake was changed by another job in the meantime")
    commit(spark, target)


def _layer(spark: SparkSession, root: str, layer: str, path: str) -> DataFrame:
    stored = f"{root.rstrip('/')}/{path}"
    if layer == SILVER:
        return read_silver(spark, stored)
    return spark.read.parquet(stored) if layer == SUMS else read_kpi_csv(spark, stored, layer)


def read_layer(spark: SparkSession, root: str, layer: str) -> DataFrame | None:
    """Silver or a Gold table of the valid state; None if the lake is empty."""
    parts = [_layer(spark, root, layer, p.path) for p in _parts(spark, current_state(spark, root)) if p.layer == layer]
    return functools.reduce(DataFrame.unionByName, parts) if parts else None


def stored_layers(spark: SparkSession, root: str) -> DataFrame:
    """(layer, rows, trips) of Silver and the Gold tables as a reader finds them; trips is what their counts add up to."""
    found = []
    for layer in (SILVER, *KPI_FOLDERS):
        if (table := read_layer(spark, root, layer)) is not None:
            trips = F.count("*") if layer == SILVER else F.sum(TRIPS)
            found.append((layer, *table.agg(F.count("*"), trips).first()))
    return spark.createDataFrame(found, "layer string, rows bigint, trips bigint")


def kpi_sums(silver: DataFrame) -> DataFrame:
    """The sums and counts behind the three KPIs, per hour, passenger count and zone; ``kpi`` says which."""
    sums = [exact_sum(TOTAL, CENTS).alias(TOTAL)]
    for column, unit in _MEANS.items():
        sums += [exact_sum(column, unit).alias(column), F.count(column).alias(f"{column}_count")]
    rolled = F.grouping_id()  # a bit for each key that a row is not grouped by
    kpi = F.when(rolled == 3, FINANCE_KPI).when(rolled == 5, OPERATIONS_KPI).otherwise(DEMAND_KPI)
    keys = [HOUR, PASSENGERS, ZONE]
    return add_pickup_hour(silver).groupingSets([[k] for k in keys], *keys).agg(kpi.alias("kpi"), F.count("*").alias(TRIPS), *sums)


def add_sums(parts: DataFrame) -> DataFrame:
    """One row for each KPI and key, from the sums of several deliveries."""
    keys = ["kpi", HOUR, PASSENGERS, ZONE]
    return parts.groupBy(keys).agg(*[F.sum(c).alias(c) for c in parts.columns if c not in keys])


def gold_from_sums(sums: DataFrame, kpi: str) -> DataFrame:
    """A Gold table from the sums behind it."""
    mean = lambda column: round2(F.try_divide(F.col(column), F.col(f"{column}_count")))
    figures = {REVENUE_TOTAL: round2(TOTAL), TIP_MEAN: mean(TIP), DURATION_MEAN: mean(DURATION), DISTANCE_MEAN: mean(DISTANCE)}
    return sums.where(F.col("kpi") == kpi).select([figures[c].alias(c) if c in figures else F.col(c) for c in KPI_SCHEMAS[kpi].names])


def _digest(delivery: DataFrame) -> str:
    """A name that is equal for equal rows in any order."""
    found = delivery.agg(F.count("*").alias("rows"), F.sum(F.xxhash64(*delivery.columns).cast("decimal(38,0)")).alias("content")).first()
    return f"{found.rows}:{found.content}"


def _land(delivery: DataFrame, root: str) -> tuple[DataFrame, str]:
    """The delivery as stored unchanged in Bronze, and the path of its load within the lake."""
    spark, load = delivery.sparkSession, f"load={uuid.uuid4().hex}"
    require_trip_columns(delivery)
    delivery.write.parquet(f"{root.rstrip('/')}/{load}/bronze")
    return spark.read.schema(delivery.schema).parquet(f"{root.rstrip('/')}/{load}/bronze"), load


def _recorded(spark: SparkSession, root: str, paths: dict[str, str]) -> list[tuple]:
    return [(layer, path, _layer(spark, root, layer, path).count()) for layer, path in paths.items()]


def replace_all(delivery: DataFrame, root: str) -> bool:
    """Refresh the whole lake from one delivery; without a clean trip it stays as it was. Returns whether it changed."""
    spark, before = delivery.sparkSession, current_state(delivery.sparkSession, root)
    landed, load = _land(delivery, root)
    lakehouse_refresh(spark, landed, f"{root.rstrip('/')}/{load}")
    paths = {SILVER: f"{load}/silver/taxis_limpio", SUMS: f"{load}/sums", **{kpi: f"{load}/gold/{kpi}" for kpi in KPI_FOLDERS}}
    if not is_stored(spark, f"{root.rstrip('/')}/{paths[SILVER]}"):
        return False
    kpi_sums(_layer(spark, root, SILVER, paths[SILVER])).coalesce(1).write.parquet(f"{root.rstrip('/')}/{paths[SUMS]}")
    _publish(spark, root, [*_recorded(spark, root, paths), (DELIVERY, _digest(landed), landed.count())], before)
    return True


def add_delivery(delivery: DataFrame, root: str) -> bool:
    """Add a delivery to the lake without reading earlier trips again.

    A delivery that is already part of the lake, in whatever order its rows come, and one without a clean trip change nothing.
    Returns whether the lake changed.
    """
    spark, before = delivery.sparkSession, current_state(delivery.sparkSession, root)
    parts, name, base = _parts(spark, before), _digest(delivery), root.rstrip("/")
    if any(p.layer == DELIVERY and p.path == name for p in parts):
        return False
    landed, load = _land(delivery, root)
    clean = clean_trips(landed).select(SILVER_SCHEMA.names)
    if clean.isEmpty():
        return False
    paths = {SILVER: f"{load}/silver/taxis_limpio", SUMS: f"{load}/sums", **{kpi: f"{load}/gold/{kpi}" for kpi in KPI_FOLDERS}}
    write_silver(clean, f"{base}/{paths[SILVER]}")
    sums = [kpi_sums(_layer(spark, root, SILVER, paths[SILVER])), *(_layer(spark, root, SUMS, p.path) for p in parts if p.layer == SUMS)]
    add_sums(functools.reduce(DataFrame.unionByName, sums)).coalesce(1).write.parquet(f"{base}/{paths[SUMS]}")
    for kpi in KPI_FOLDERS:
        write_kpi_csv(gold_from_sums(_layer(spark, root, SUMS, paths[SUMS]), kpi), f"{base}/{paths[kpi]}", kpi)
    kept = [p for p in parts if p.layer in (SILVER, DELIVERY)]
    _publish(spark, root, [*kept, *_recorded(spark, root, paths), (DELIVERY, name, landed.count())], before)
    return True


def go_back(spark: SparkSession, root: str, state: str | None) -> bool:
    """Return to a former state (None: the empty lake), after checking that all its parts are still whole.

    Returns whether the lake changed; it doesn't if it is in that state already.
    """
    before = current_state(spark, root)
    parts = _parts(spark, state)
    if parts == _parts(spark, before):
        return False
    for part in parts:
        if part.layer != DELIVERY:
            whole = is_stored(spark, f"{root.rstrip('/')}/{part.path}") and _layer(spark, root, part.layer, part.path).count() == part.rows
            if not whole:
                raise RuntimeError(f"not returned to {state}: {part.path} is no longer whole")
    _publish(spark, root, parts, before)
    return True


def gold_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the stored Gold tables in one form: kpi, key, trips and the tables' own figures, null where a table lacks them."""
    figures = {TRIPS: "bigint", REVENUE_TOTAL: "double", TIP_MEAN: "double", DURATION_MEAN: "double", DISTANCE_MEAN: "double"}
    rows = spark.createDataFrame([], "kpi string, key double, " + ", ".join(f"{c} {kind}" for c, kind in figures.items()))
    for kpi, key in KEYS.items():
        if (table := read_layer(spark, root, kpi)) is not None:
            own = [F.col(c) if c in table.columns else F.lit(None).cast(kind).alias(c) for c, kind in figures.items()]
            rows = rows.unionByName(table.select(F.lit(kpi).alias("kpi"), F.col(key).cast("double").alias("key"), *own))
    return rows
