"""Small Bronze trip tables built by tests, with the columns and types of delivered trips."""

from __future__ import annotations

from taxilake.schemas import BRONZE_TRIP_SCHEMA


def trip(pickup, dropoff, passengers=1.0, distance=1.0, zone=1, dropoff_zone=2, total=10.0, tip=1.0, vendor=1):
    """One made-up trip record as a tuple in Bronze column order."""
    values = {
        "VendorID": vendor,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": dropoff,
        "passenger_count": passengers,
        "trip_distance": distance,
        "RatecodeID": 1.0,
        "store_and_fwd_flag": "N",
        "PULocationID": zone,
        "DOLocationID": dropoff_zone,
        "payment_type": 1,
        "fare_amount": total - tip,
        "extra": 0.0,
        "mta_tax": 0.0,
        "tip_amount": tip,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.0,
        "total_amount": total,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
    }
    return tuple(values[f.name] for f in BRONZE_TRIP_SCHEMA.fields)


def bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE_TRIP_SCHEMA)
