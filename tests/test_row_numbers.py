"""Row numbers over many partitions must be whole, with extra columns and whether or not Spark reuses exchanges."""

import pytest
from pyspark.sql import functions as F

from taxilake.operators.ordering import number_rows


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_are_complete(spark, reuse):
    rows = 1_200_000
    table = spark.range(0, rows, 1, 6).select(F.xxhash64("id").alias("key"), F.col("id").alias("extra"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        found = number_rows(table, [F.asc("key")]).agg(
            F.count("*"), F.min("position"), F.max("position"), F.count_distinct("position"), F.count_distinct("extra")
        ).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(found) == (rows, 1, rows, rows, rows)
