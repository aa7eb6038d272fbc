"""Plain files on the storage that Spark uses, opened from Python on any machine."""

from __future__ import annotations

from pyspark.sql import SparkSession


def qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` with the scheme and host that Spark would use, so that every executor means the same place."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def is_stored(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` exists."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def open_storage(uri: str):
    """The pyarrow file system of a qualified URI, and the path within it."""
    from pyarrow import fs

    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    names = {"s3a": "s3", "s3n": "s3"}
    return fs.FileSystem.from_uri(f"{names.get(scheme, scheme)}:{rest}")
