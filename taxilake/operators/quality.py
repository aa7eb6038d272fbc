"""Quality accounting over Bronze: discard summary, gates, per-rule counts, quarantine, profiles.

Each accounting query is one pass over Bronze with one global aggregate (a
partial aggregate per task and a single tiny merge), or a narrow filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilake.functions.numbers import fixed_text, percent
from taxilake.operators import hash_marks
from taxilake.operators.cleaning import (
    BRONZE_DURATION_SQL,
    TRIP_DURATION_SQL,
    bronze_duration,
    clean_flag,
    discard_reason,
    distance_ok,
    passengers_ok,
)
from taxilake.schemas import BRONZE_COLUMNS, DISTANCE, DURATION, PASSENGERS
from taxilake.session import checkpointed

RULES = ("passengers", "distance", "duration")


def clean_counts(bronze: DataFrame) -> DataFrame:
    """One row: raw_rows and clean_rows, from a single scan."""
    return bronze.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(clean_flag(bronze)).alias("clean_rows"),
    )


def discard_pct(raw: str = "raw_rows", discarded: str = "discarded_rows"):
    """Discarded percentage, 0.0 when there is no input."""
    return F.coalesce(percent(F.col(discarded), F.col(raw)), F.lit(0.0))


def quality_summary(bronze: DataFrame) -> DataFrame:
    """Raw, clean and discarded counts, the discarded percentage, its complement and its text."""
    return (
        clean_counts(bronze)
        .withColumn("discarded_rows", F.col("raw_rows") - F.col("clean_rows"))
        .withColumn("discarded_pct", discard_pct())
        .withColumn("quality_pct", F.lit(100.0) - F.col("discarded_pct"))
        .withColumn("discarded_pct_text", fixed_text("discarded_pct", 1))
    )


def silver_gate(bronze: DataFrame) -> DataFrame:
    """Whether Silver may be written: stop on an empty Bronze or when nothing is clean."""
    counts = clean_counts(bronze)
    raw, clean = F.col("raw_rows"), F.col("clean_rows")
    return counts.select(
        raw.alias("bronze_rows"),
        clean.alias("clean_rows"),
        ((raw > 0) & (clean > 0)).alias("proceed"),
        F.when(raw == 0, F.lit("empty_bronze")).when(clean == 0, F.lit("no_clean_rows")).alias("reason"),
    )


def discard_reasons(bronze: DataFrame) -> DataFrame:
    """Rows failing each rule judged on its own, and rows failing any, in one scan."""
    fails = {
        "passengers": ~F.coalesce(passengers_ok(), F.lit(False)),
        "distance": ~F.coalesce(distance_ok(), F.lit(False)),
        "duration": ~F.coalesce(bronze_duration(bronze) > 0, F.lit(False)),
        "any": ~clean_flag(bronze),
    }
    counts = bronze.agg(*[F.count_if(cond).alias(rule) for rule, cond in fails.items()])
    return counts.unpivot([], list(fails), "rule", "rows")


def bronze_null_profile(bronze: DataFrame) -> DataFrame:
    """Null count of every delivered column, next to the row count; one scan."""
    cols = list(bronze.columns)
    counts = bronze.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stacked = F.expr(
        f"stack({len(cols)}, " + ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols)) + ") AS (column_name, null_rows)"
    )
    return counts.select(stacked, F.col("_rows").alias("rows"))


def discard_quarantine(bronze: DataFrame) -> DataFrame:
    """Every discarded Bronze row exactly as delivered, tagged with the first rule it fails."""
    tagged = bronze.withColumn("reason", discard_reason(bronze))
    return tagged.where(F.col("reason").isNotNull())


def duplicate_trip_report(bronze: DataFrame, broadcast_max_rows: int = 1_000_000) -> DataFrame:
    """Rows delivered more than once (equal in every column, nulls equal), with their copy count.

    Rows are first counted by a hash, which shuffles a few bytes a row. Only
    rows whose hash repeats are then grouped on all columns, which settles
    hashes that are equal by chance. Where more than ``broadcast_max_rows``
    hashes repeat, too many to send to every task, all rows are grouped. Both
    ways give the same report, and both aggregate partially in each task, so a
    row repeated millions of times reaches the shuffle as one row per task.
    """
    cols = list(bronze.columns)
    row_hash = F.xxhash64(*cols)
    hashes = bronze.groupBy(row_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_rows"))
    repeated = checkpointed(hashes.where(F.col("_rows") >= 2).select("_hash"))
    if repeated.count() <= broadcast_max_rows:
        bronze = bronze.join(F.broadcast(repeated), row_hash == F.col("_hash"), "left_semi")
    groups = bronze.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2)


def _comparable(trips: DataFrame) -> DataFrame:
    """``trips`` with one form of NaN and of zero, so that equal rows have equal hashes."""
    decimals = {f.name for f in trips.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return trips.select(*[(F.when(F.isnan(c), float("nan")).otherwise(F.col(c) + 0.0)).alias(c) if c in decimals else F.col(c) for c in trips.columns])


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Each distinct row once. Only rows that share their hash with another one are moved and compared."""
    trips = _comparable(trips)
    row_hash = F.xxhash64(*trips.columns)
    repeated = trips.groupBy(row_hash.alias("_hash")).count().where("count > 1")
    several, single = hash_marks.split(trips, row_hash, hash_marks.mark(repeated))
    return single.unionByName(several.distinct())


def delivery_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Trips that two deliveries don't hold equally often, and ``change``: how many more the later one has, negative if fewer.

    Rows are the same if all columns are: null equals null, NaN equals NaN, 0.0 equals -0.0. Both deliveries have the same columns.

    Rows are first counted by a hash, which shuffles a few bytes a row. Full rows move only where these counts differ, however
    many that are. A second hash is summed up alongside, so that different rows with one hash can't hide each other.
    """
    cols = list(earlier.columns)

    def signed(delivery: DataFrame, sign: int) -> DataFrame:
        return _comparable(delivery.select(cols)).withColumn("_sign", F.lit(sign))

    rows = signed(earlier, -1).unionByName(signed(later, 1))
    row_hash, other_hash = F.xxhash64(*cols), F.hash(*reversed(cols))
    hashes = rows.groupBy(row_hash.alias("_hash")).agg(F.sum("_sign").alias("_change"), F.sum(F.col("_sign") * other_hash.cast("long")).alias("_check"))
    differing, _ = hash_marks.split(rows, row_hash, hash_marks.mark(hashes.where("_change != 0 OR _check != 0")))
    return differing.groupBy(*cols).agg(F.sum("_sign").alias("change")).where("change != 0")


# Reference SQL (DuckDB) for the accounting queries.
_CLEAN_CONDITION = f"coalesce({PASSENGERS} > 0 AND {DISTANCE} > 0 AND {DURATION} > 0, false)"

QUALITY_SUMMARY_SQL = (
    "WITH c AS (SELECT count(*) AS raw_rows, count(*) FILTER (WHERE "
    f"{_CLEAN_CONDITION}) AS clean_rows FROM ({TRIP_DURATION_SQL})), "
    "d AS (SELECT raw_rows, clean_rows, raw_rows - clean_rows AS discarded_rows, "
    "CASE WHEN raw_rows = 0 THEN 0.0 ELSE CAST(raw_rows - clean_rows AS DOUBLE) * 100 / raw_rows END "
    "AS discarded_pct FROM c) "
    "SELECT raw_rows, clean_rows, discarded_rows, discarded_pct, 100.0 - discarded_pct AS quality_pct, "
    "printf('%.1f', discarded_pct) AS discarded_pct_text FROM d"
)

SILVER_GATE_SQL = (
    "WITH c AS (SELECT count(*) AS bronze_rows, count(*) FILTER (WHERE "
    f"{_CLEAN_CONDITION}) AS clean_rows FROM ({TRIP_DURATION_SQL})) "
    "SELECT bronze_rows, clean_rows, bronze_rows > 0 AND clean_rows > 0 AS proceed, "
    "CASE WHEN bronze_rows = 0 THEN 'empty_bronze' WHEN clean_rows = 0 THEN 'no_clean_rows' END AS reason FROM c"
)

DISCARD_REASONS_SQL = (
    f"WITH t AS ({TRIP_DURATION_SQL}) "
    f"SELECT 'passengers' AS rule, count(*) FILTER (WHERE NOT coalesce({PASSENGERS} > 0, false)) AS rows FROM t "
    f"UNION ALL SELECT 'distance', count(*) FILTER (WHERE NOT coalesce({DISTANCE} > 0, false)) FROM t "
    f"UNION ALL SELECT 'duration', count(*) FILTER (WHERE NOT coalesce({DURATION} > 0, false)) FROM t "
    f"UNION ALL SELECT 'any', count(*) FILTER (WHERE NOT {_CLEAN_CONDITION}) FROM t"
)

BRONZE_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, count(*) AS rows FROM taxi_trips"
    for c in BRONZE_COLUMNS
)

DISCARD_QUARANTINE_SQL = (
    f"SELECT * EXCLUDE (_minutes), CASE WHEN NOT coalesce({PASSENGERS} > 0, false) THEN 'passengers' "
    f"WHEN NOT coalesce({DISTANCE} > 0, false) THEN 'distance' ELSE 'duration' END AS reason "
    f"FROM (SELECT *, {BRONZE_DURATION_SQL} AS _minutes FROM taxi_trips) "
    f"WHERE NOT coalesce({PASSENGERS} > 0 AND {DISTANCE} > 0 AND _minutes > 0, false)"
)

DUPLICATE_TRIP_REPORT_SQL = (
    f"SELECT {', '.join(BRONZE_COLUMNS)}, count(*) AS copies FROM taxi_trips "
    f"GROUP BY ALL HAVING count(*) >= 2"
)
