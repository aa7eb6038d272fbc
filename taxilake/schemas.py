"""Column names and table schemas shared by every layer.

Column names are the external contract of the tables (they keep the names the
Gold CSV consumers expect); Python identifiers in the library are English.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Trip columns the cleaning and the KPIs read.
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PASSENGERS = "passenger_count"
DISTANCE = "trip_distance"
ZONE = "PULocationID"
DROPOFF_ZONE = "DOLocationID"
TIP = "tip_amount"
TOTAL = "total_amount"
FARE = "fare_amount"
PAYMENT = "payment_type"

# Columns appended by the Silver cleaning and the KPI stage.
DURATION = "duracion_minutos"
HOUR = "hora"

# Gold KPI column names.
REVENUE_TOTAL = "ingreso_total"
TIP_MEAN = "propina_promedio"
TRIPS = "total_viajes"
DURATION_MEAN = "duracion_promedio_min"
DISTANCE_MEAN = "distancia_promedio_km"

# Gold folder names, in the order the Gold job writes them.
FINANCE_KPI = "kpi_financiero"
OPERATIONS_KPI = "kpi_operativo"
DEMAND_KPI = "kpi_demanda"
KPI_FOLDERS = (FINANCE_KPI, OPERATIONS_KPI, DEMAND_KPI)

# Bronze trip records as delivered: times arrive as text.
BRONZE_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField(PICKUP, T.StringType()),
        T.StructField(DROPOFF, T.StringType()),
        T.StructField(PASSENGERS, T.DoubleType()),
        T.StructField(DISTANCE, T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField(ZONE, T.LongType()),
        T.StructField(DROPOFF_ZONE, T.LongType()),
        T.StructField(PAYMENT, T.LongType()),
        T.StructField(FARE, T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField(TIP, T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField(TOTAL, T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)

BRONZE_COLUMNS = tuple(f.name for f in BRONZE_TRIP_SCHEMA.fields)
CHARGE_COLUMNS = (
    FARE,
    "extra",
    "mta_tax",
    TIP,
    "tolls_amount",
    "improvement_surcharge",
    TOTAL,
    "congestion_surcharge",
    "airport_fee",
)

# Silver: Bronze columns with both times as timestamps, plus the duration.
SILVER_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.TimestampType() if f.name in (PICKUP, DROPOFF) else f.dataType)
        for f in BRONZE_TRIP_SCHEMA.fields
    ]
    + [T.StructField(DURATION, T.DoubleType())]
)

FINANCE_SCHEMA = T.StructType(
    [
        T.StructField(HOUR, T.IntegerType()),
        T.StructField(REVENUE_TOTAL, T.DoubleType()),
        T.StructField(TIP_MEAN, T.DoubleType()),
        T.StructField(TRIPS, T.LongType()),
    ]
)
OPERATIONS_SCHEMA = T.StructType(
    [
        T.StructField(PASSENGERS, T.DoubleType()),
        T.StructField(DURATION_MEAN, T.DoubleType()),
        T.StructField(DISTANCE_MEAN, T.DoubleType()),
        T.StructField(TRIPS, T.LongType()),
    ]
)
DEMAND_SCHEMA = T.StructType(
    [
        T.StructField(ZONE, T.LongType()),
        T.StructField(TRIPS, T.LongType()),
    ]
)
KPI_SCHEMAS = {
    FINANCE_KPI: FINANCE_SCHEMA,
    OPERATIONS_KPI: OPERATIONS_SCHEMA,
    DEMAND_KPI: DEMAND_SCHEMA,
}

# Columns the cleaning and KPIs cannot do without, and the type families they accept.
REQUIRED_COLUMNS = (
    (PICKUP, "time"),
    (DROPOFF, "time"),
    (PASSENGERS, "numeric"),
    (DISTANCE, "numeric"),
    (TIP, "numeric"),
    (TOTAL, "numeric"),
    (ZONE, "integer"),
)
