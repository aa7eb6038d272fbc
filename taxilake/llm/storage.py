"""Intermediate results on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder, so a lost executor loses nothing."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def numbered(documents: DataFrame) -> DataFrame:
    """``documents`` with a unique ``number`` for each row, in the order of doc_id, a null id first.

    Ids that are all there and unique serve as they are. Otherwise rows are sorted and
    stored with their numbers; those that share an id are put in order by a hash of their text.
    """
    if documents.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return documents.withColumn("number", F.col("doc_id").cast("long"))
    return checkpointed(documents.orderBy("doc_id", F.xxhash64("text")).withColumn("number", F.monotonically_increasing_id()))
