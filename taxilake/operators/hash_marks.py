"""Picking out the rows of a large table whose hash is among many others, without moving the table.

The wanted hashes are marked in a bitmap of fixed size, which every task gets. A row whose bit isn't set has none of these
hashes. One whose bit is set may have another hash with the same bit, so whoever uses the rows has to bear a few too many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.session import checkpointed

#: The bitmap has ``LINES`` lines of ``WORDS`` numbers of 64 bits: 32 MB if full.
LINES, WORDS = 1 << 16, 64


def _line(value: Column) -> Column:
    return F.pmod(value, F.lit(LINES))


def _word(value: Column) -> Column:
    return F.pmod(F.shiftright(value, 16), F.lit(WORDS)).cast("int")


def _bit(value: Column) -> Column:
    return F.pmod(F.shiftright(value, 22), F.lit(64)).cast("int")


def mark(hashes: DataFrame) -> DataFrame:
    """The bitmap of the 64-bit hashes in the column ``_hash``."""
    value = F.col("_hash")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _bit(value))
    words = hashes.groupBy(_line(value).alias("_line"), _word(value).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    held = words.groupBy("_line").agg(F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_held"))
    line = F.transform(F.sequence(F.lit(0), F.lit(WORDS - 1)), lambda k: F.coalesce(F.try_element_at("_held", k), F.lit(0).cast("long")))
    return checkpointed(held.select("_line", line.alias("_words")))


def split(rows: DataFrame, value: Column, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose hash ``value`` is marked, with a few others; and the rest, whose hash surely isn't."""
    looked_up = rows.withColumn("_value", value).join(F.broadcast(marks), _line(F.col("_value")) == F.col("_line"), "left")
    is_set = F.coalesce(F.getbit(F.get("_words", _word(F.col("_value"))), _bit(F.col("_value"))) == 1, F.lit(False))
    return looked_up.where(is_set).select(rows.columns), looked_up.where(~is_set).select(rows.columns)
