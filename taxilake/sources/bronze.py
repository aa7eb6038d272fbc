"""Bronze trip records: reading them and checking their schema before any write.

Bronze is read with the schema in the Parquet footers; the seven columns
the cleaning and KPIs need are checked up front and every other column
passes through untouched.

Months of a feed differ: columns change their type, their place or the case of their
name, and come and go. :func:`read_mixed_trips` settles that for each file
before any row is read, so all files form one table.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilake.functions.timestamps import as_trip_time
from taxilake.schemas import BRONZE_TRIP_SCHEMA, DROPOFF, PICKUP, REQUIRED_COLUMNS

_TIME_TYPES = (T.StringType, T.TimestampType, T.TimestampNTZType)
_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC_TYPES = _INTEGER_TYPES + (T.FloatType, T.DoubleType, T.DecimalType)
_ACCEPTED = {"time": _TIME_TYPES, "numeric": _NUMERIC_TYPES, "integer": _INTEGER_TYPES}


def read_trips(spark: SparkSession, *paths: str) -> DataFrame:
    """Bronze trip records from one or more Parquet files or folders."""
    return spark.read.parquet(*paths)


def schema_report(schema: T.StructType) -> list[tuple[str, bool, str | None, bool]]:
    """For each required column: (name, found, input type as SQL name, acceptable)."""
    fields = {f.name: f.dataType for f in schema.fields}
    report = []
    for name, family in REQUIRED_COLUMNS:
        data_type = fields.get(name)
        found = data_type is not None
        ok = found and isinstance(data_type, _ACCEPTED[family])
        report.append((name, found, data_type.simpleString() if found else None, ok))
    return report


def bronze_schema_check(spark: SparkSession, bronze: DataFrame) -> DataFrame:
    """The schema report as a DataFrame: column_name, found, input_type, ok.

    It reads only the schema (file footers), never the rows.
    """
    return spark.createDataFrame(
        schema_report(bronze.schema), "column_name string, found boolean, input_type string, ok boolean"
    )


def require_trip_columns(bronze: DataFrame) -> None:
    """Raise before anything is written when a required column is missing or mistyped."""
    bad = [(name, kind) for name, found, kind, ok in schema_report(bronze.schema) if not ok]
    if bad:
        detail = ", ".join(f"{name} ({kind or 'missing'})" for name, kind in bad)
        raise ValueError(f"Bronze schema check failed: {detail}")


def read_mixed_trips(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """One Bronze of several delivered files, with the usual columns in their usual order and both times as timestamps.

    Names are matched in any case. Numbers get the usual types, and a value that doesn't fit its type becomes null. A missing column is
    null, and one that no trip has is left out. Raises before reading rows if a file lacks a column that
    the cleaning and KPIs need, holds it in an unusable type, or has two columns with one name. Files with equal
    schemas are read by one scan, so a long feed makes a short plan.
    """
    alike: dict[str, list[str]] = {}
    schemas, faults = {}, []
    for path in sorted(paths):
        schema = _usual_names(spark, path, faults)
        alike.setdefault(schema.json(), []).append(path)
        schemas[schema.json()] = schema
    if faults:
        raise ValueError("Bronze schema check failed: " + "; ".join(faults))
    tables = [_usual_columns(spark.read.schema(schemas[key]).parquet(*same)) for key, same in alike.items()]
    return functools.reduce(DataFrame.unionByName, tables)


def _usual_names(spark: SparkSession, path: str, faults: list[str]) -> T.StructType:
    """The schema of a delivered file; what speaks against reading it is added to ``faults``."""
    stored = spark.read.option("mergeSchema", False).parquet(path).schema
    usual = {name.lower(): name for name in BRONZE_TRIP_SCHEMA.names}
    lowered = [name.lower() for name in stored.names]
    faults += [f"{path}: {usual[name]} stands twice" for name in usual if lowered.count(name) > 1]
    named = T.StructType([T.StructField(usual.get(f.name.lower(), f.name), f.dataType) for f in stored.fields])
    faults += [f"{path}: {name} ({kind or 'missing'})" for name, _, kind, ok in schema_report(named) if not ok]
    return T.StructType(sorted(named.fields, key=lambda f: f.name))


def _usual_columns(trips: DataFrame) -> DataFrame:
    """``trips`` with the columns of BRONZE_TRIP_SCHEMA, both times as timestamps."""

    def column(field: T.StructField):
        if field.name not in trips.columns:
            return F.lit(None).cast(field.dataType)
        if field.name in (PICKUP, DROPOFF):
            return as_trip_time(field.name, trips.schema[field.name].dataType.simpleString())
        return F.col(field.name).try_cast(field.dataType)

    return trips.select(*[column(f).alias(f.name) for f in BRONZE_TRIP_SCHEMA.fields])
