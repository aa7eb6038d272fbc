"""Consecutive row positions in a total order, computed without a single-task window.

``row_number()`` over a window with no PARTITION BY moves every row into one
task. ``number_rows`` instead sorts with Spark's range-partitioned sort, reads
each row's index inside its sorted partition from ``monotonically_increasing_id``
(partition index in the high bits, row index in the low 33 bits), counts rows
per partition, and adds the count of all earlier partitions. The per-partition
counts table has one row per sorted partition (and group), so it is small no
matter how many rows are numbered. The sorted rows are stored once before they are
counted: two sorts of the same rows may cut their partitions at different places.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilake.session import checkpointed

_LOW_BITS = (1 << 33) - 1


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str = "position",
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Append ``name``: 1, 2, 3, ... following ``order_by``, restarting for each ``group_by`` value.

    Rows that tie on every ordering column get distinct positions in an
    unspecified order among themselves. Null group values form their own group.
    """
    groups = list(group_by)
    ordered = checkpointed(
        df.orderBy(*[F.asc_nulls_last(g) for g in groups], *order_by)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_rid", 33))
        .withColumn("_idx", F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)))
    )
    stats = ordered.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    o = offsets.alias("_o")
    r = ordered.alias("_r")
    cond = F.col("_r._part") == F.col("_o._part")
    for g in groups:
        cond = cond & F.col(f"_r.{g}").eqNullSafe(F.col(f"_o.{g}"))
    joined = r.join(o, cond, "inner")
    position = F.col("_o._before") + F.col("_r._idx") - F.col("_o._first") + F.lit(1)
    return joined.select("_r.*", position.cast("long").alias(name)).drop("_rid", "_part", "_idx")
