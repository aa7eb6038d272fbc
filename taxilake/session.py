"""Session settings the jobs rely on, and the shared work folder.

Times in the trip data are UTC wall-clock, so hour-of-day, calendar hours and
month labels are taken in UTC. Jobs that write intermediate tables use the
folder the cluster names in ``spark.checkpoint.dir``; that folder must be on
storage every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the zone the trip times are written in."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Raises when neither ``SparkContext.setCheckpointDir`` nor the
    ``spark.checkpoint.dir`` setting names one: jobs must not fall back to a
    machine-local folder on a cluster.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir for this session")
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/taxilake/{name}-{uuid.uuid4().hex[:12]}"
