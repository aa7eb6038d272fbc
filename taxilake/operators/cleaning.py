"""Silver cleaning: the three quality rules, time normalisation and trip duration.

Rules (and only these; duplicates, refunds, stray dates, long trips and null
zones all stay):

* passengers: ``passenger_count > 0``
* distance: ``trip_distance > 0``
* duration: the whole-second duration in minutes is ``> 0``, which also
  drops rows whose pickup or drop-off time does not parse.

Nulls fail a rule; NaN passes, because Spark orders NaN above every number.
The two column rules are plain comparisons on Bronze columns, so Catalyst
pushes them into the Parquet scan; the duration rule runs right after it in
the same stage. Cleaning is narrow: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.functions.timestamps import as_trip_time, duration_minutes, epoch_seconds
from taxilake.schemas import DISTANCE, DROPOFF, DURATION, HOUR, PASSENGERS, PICKUP


def passengers_ok() -> Column:
    """True when the passenger count is positive; null when it is null."""
    return F.col(PASSENGERS) > 0


def distance_ok() -> Column:
    """True when the metered distance is positive; null when it is null."""
    return F.col(DISTANCE) > 0


def _time_type(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def bronze_duration(df: DataFrame) -> Column:
    """Duration in minutes computed straight from Bronze columns of any accepted time type."""
    return duration_minutes(as_trip_time(PICKUP, _time_type(df, PICKUP)), as_trip_time(DROPOFF, _time_type(df, DROPOFF)))


def clean_flag(df: DataFrame) -> Column:
    """Boolean column: does this Bronze row survive all three rules? Never null."""
    return F.coalesce(passengers_ok() & distance_ok() & (bronze_duration(df) > 0), F.lit(False))


def discard_reason(df: DataFrame) -> Column:
    """The first rule a Bronze row fails, in the order passengers, distance, duration; null if clean."""
    return (
        F.when(~F.coalesce(passengers_ok(), F.lit(False)), F.lit("passengers"))
        .when(~F.coalesce(distance_ok(), F.lit(False)), F.lit("distance"))
        .when(~F.coalesce(bronze_duration(df) > 0, F.lit(False)), F.lit("duration"))
    )


def filter_passengers(df: DataFrame) -> DataFrame:
    """Keep trips with a positive passenger count; zero, negative and null are dropped."""
    return df.where(passengers_ok())


def filter_distance(df: DataFrame) -> DataFrame:
    """Keep trips with a positive metered distance; zero, negative and null are dropped."""
    return df.where(distance_ok())


def normalize_timestamps(df: DataFrame) -> DataFrame:
    """Replace the pickup and drop-off columns, in place, by timestamps; bad text becomes null."""
    return df.withColumns(
        {
            PICKUP: as_trip_time(PICKUP, _time_type(df, PICKUP)),
            DROPOFF: as_trip_time(DROPOFF, _time_type(df, DROPOFF)),
        }
    )


def add_trip_duration(df: DataFrame) -> DataFrame:
    """Append ``duracion_minutos`` from the whole seconds of normalised pickup and drop-off."""
    return df.withColumn(DURATION, duration_minutes(PICKUP, DROPOFF))


def filter_duration(df: DataFrame) -> DataFrame:
    """Keep trips with a positive duration; null, zero and negative durations are dropped."""
    return df.where(F.col(DURATION) > 0)


def clean_trips(bronze: DataFrame) -> DataFrame:
    """Bronze to Silver rows: all three rules, times as timestamps, duration appended.

    The column rules come first so they reach the Parquet reader as pushed
    filters; every other column passes through untouched and in place. The
    times come out of ``inline``, which Spark moves no filter through:
    otherwise the duration rule would parse them a second time.
    """
    times = F.struct(*[as_trip_time(c, _time_type(bronze, c)).alias(f"_{c}") for c in (PICKUP, DROPOFF)])
    parsed = bronze.where(passengers_ok() & distance_ok()).select("*", F.inline(F.array(times)))
    in_place = [F.col(f"_{c}").alias(c) if c in (PICKUP, DROPOFF) else F.col(f"`{c}`") for c in bronze.columns]
    return parsed.select(*in_place).transform(add_trip_duration).transform(filter_duration)


def add_pickup_hour(silver: DataFrame) -> DataFrame:
    """Append ``hora``, the UTC hour of day 0..23 of the pickup time, whatever the session's time zone."""
    return silver.withColumn(HOUR, F.floor(F.pmod(epoch_seconds(PICKUP), F.lit(86_400)) / 3600).cast("int"))


def _parse_time_sql(col: str) -> str:
    pattern = r"^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$"
    date_part = f"regexp_extract({col}, '{pattern}', 1)"
    time_part = f"regexp_extract({col}, '{pattern}', 2)"
    return (
        f"CASE WHEN {date_part} <> '' AND substr({date_part}, 1, 4) <> '0000' "
        f"THEN TRY_CAST({date_part} || ' ' || {time_part} AS TIMESTAMP) END"
    )


# Reference SQL (DuckDB, over a view named taxi_trips) for the cleaning steps.
NORMALIZE_TIMESTAMPS_SQL = (
    f"SELECT * REPLACE ({_parse_time_sql(PICKUP)} AS {PICKUP}, {_parse_time_sql(DROPOFF)} AS {DROPOFF}) "
    "FROM taxi_trips"
)

# Duration in minutes computed from the Bronze text columns, for queries that keep the text.
BRONZE_DURATION_SQL = (
    f"((floor(epoch_us({_parse_time_sql(DROPOFF)}) / 1000000.0) "
    f"- floor(epoch_us({_parse_time_sql(PICKUP)}) / 1000000.0)) / 60)"
)

TRIP_DURATION_SQL = (
    f"SELECT *, (floor(epoch_us({DROPOFF}) / 1000000.0) - floor(epoch_us({PICKUP}) / 1000000.0)) / 60 "
    f"AS {DURATION} FROM ({NORMALIZE_TIMESTAMPS_SQL})"
)

FILTER_PASSENGERS_SQL = f"SELECT * FROM taxi_trips WHERE {PASSENGERS} > 0"

FILTER_DISTANCE_SQL = f"SELECT * FROM taxi_trips WHERE {DISTANCE} > 0"

FILTER_DURATION_SQL = f"SELECT * FROM ({TRIP_DURATION_SQL}) WHERE {DURATION} > 0"

SILVER_CLEAN_SQL = (
    f"SELECT * FROM ({TRIP_DURATION_SQL}) "
    f"WHERE {PASSENGERS} > 0 AND {DISTANCE} > 0 AND {DURATION} > 0"
)

PICKUP_HOUR_SQL = f"SELECT *, CAST(hour({PICKUP}) AS INTEGER) AS {HOUR} FROM ({SILVER_CLEAN_SQL})"
