"""Silver as a list of valid files, so that stored trips can be replaced safely.

Trip files arrive, are published again, and leave many small files behind. Each load therefore writes files of its own,
in a folder for each pickup zone, and then stores a new list of the files that count. The list becomes valid in one
step (:mod:`taxilake.sources.versions`), and readers take the newest valid one. A job that breaks off before
that leaves Silver as it was; what it wrote is in no list.

Every trip carries the name of the file it came from. Loading a file again drops all its earlier trips: stored
files that hold nothing else leave the list, and files that also hold other trips are written again without them.
Other files, and the folders of zones that the trip file never had, stay as they are.

There is one writer at a time; a second one fails instead of undoing the first. Files that are no longer
listed stay on storage for readers still at work. :func:`unlisted_files` names them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilake.operators.cleaning import clean_trips
from taxilake.schemas import SILVER_SCHEMA, ZONE
from taxilake.sources.bronze import require_trip_columns
from taxilake.sources.landing import list_files
from taxilake.sources.versions import commit, latest_version, next_version

SOURCE = "source_file"
TRIPS_SCHEMA = T.StructType([*SILVER_SCHEMA.fields, T.StructField(SOURCE, T.StringType())])
#: One row for each stored file and each trip file it holds rows of.
LIST_SCHEMA = f"path string, bytes bigint, {ZONE} bigint, {SOURCE} string, rows bigint"
FILE_BYTES = 128 << 20


def _lists(table: str) -> str:
    return f"{table.rstrip('/')}/_lists"


def _list(spark: SparkSession, version: str | None) -> DataFrame:
    return spark.read.schema(LIST_SCHEMA).parquet(version) if version else spark.createDataFrame([], LIST_SCHEMA)


def listed_files(spark: SparkSession, table: str) -> DataFrame:
    """The files that make up Silver now; none before the first load."""
    return _list(spark, latest_version(spark, _lists(table)))


def _read(spark: SparkSession, table: str, files: DataFrame) -> DataFrame:
    """Trips of some listed files. Their paths pass through the driver, where Spark keeps those of any table it reads."""
    paths = [f"{table.rstrip('/')}/{r.path}" for r in files.select("path").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], TRIPS_SCHEMA)
    return spark.read.schema(TRIPS_SCHEMA).option("basePath", table).parquet(*paths).select(TRIPS_SCHEMA.names)


def read_trips(spark: SparkSession, table: str, zones: Iterable[int] | None = None) -> DataFrame:
    """Silver's trips with the trip file each came from; with ``zones``, only the files of those zones are opened."""
    files = listed_files(spark, table)
    return _read(spark, table, files if zones is None else files.where(F.col(ZONE).isin([int(z) for z in zones])))


def _store(trips: DataFrame, table: str) -> DataFrame:
    """Write trips to a folder of their own and list its files. They don't count yet."""
    spark, folder = trips.sparkSession, f"load={uuid.uuid4().hex}"
    trips.write.partitionBy(ZONE).parquet(f"{table.rstrip('/')}/{folder}")
    written = spark.read.schema(TRIPS_SCHEMA).parquet(f"{table.rstrip('/')}/{folder}")
    path = F.regexp_extract("_metadata.file_path", r"load=[^/]+/.*$", 0)
    files = written.groupBy(path.alias("path"), F.col("_metadata.file_size").alias("bytes"), ZONE, SOURCE)
    return files.agg(F.count("*").alias("rows")).checkpoint()


def _publish(files: DataFrame, table: str, replaced: str | None) -> None:
    """Make ``files`` the valid list, in place of the list at ``replaced``."""
    spark = files.sparkSession
    target = next_version(spark, _lists(table))
    files.coalesce(1).write.parquet(target)
    if latest_version(spark, _lists(table)) != replaced:
        raise RuntimeError("Silver was changed by another job in the meantime")
    commit(spark, target)


def load_file(bronze: DataFrame, table: str, source_file: str) -> bool:
    """Put the clean trips of one delivered file in place of all that were loaded from it before.

    Returns whether Silver changed: a file without a clean trip replaces nothing. ``table`` is created by its first load.
    """
    spark = bronze.sparkSession
    require_trip_columns(bronze)
    clean = clean_trips(bronze).select(SILVER_SCHEMA.names)
    if clean.isEmpty():
        return False
    before = latest_version(spark, _lists(table))
    files = _list(spark, before)
    touched = files.where(F.col(SOURCE) == source_file).select("path").distinct()
    others = files.join(touched, "path").where(F.col(SOURCE) != source_file)
    kept = _read(spark, table, others).where(F.col(SOURCE) != source_file)
    added = _store(clean.withColumn(SOURCE, F.lit(source_file)).unionByName(kept).hint("rebalance", ZONE), table)

    def rows(listed: DataFrame) -> int:
        return listed.where(F.col(SOURCE) != source_file).agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]

    if rows(added) != rows(others):
        raise RuntimeError(f"{source_file} not loaded: trips of other files would be lost or doubled")
    _publish(files.join(touched, "path", "left_anti").unionByName(added), table, before)
    return True


def _digest(trips: DataFrame) -> tuple:
    """Number of rows and a sum over their contents, equal for equal rows in any order."""
    content = F.sum(F.xxhash64(*trips.columns).cast("decimal(38,0)"))
    return tuple(trips.agg(F.count("*"), content).first())


def compact(spark: SparkSession, table: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge the files of each zone that has more of them than its bytes need; return how many zones that were.

    The merged files are compared with the old ones, row count and contents, before they take their place.
    """
    before = latest_version(spark, _lists(table))
    files = _list(spark, before)
    stored = files.groupBy("path", "bytes", ZONE).agg(F.sum("rows").alias("rows"))
    sizes = stored.groupBy(ZONE).agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
    # Small files are mostly footers, so a zone with few trips needs no more than its share of all bytes.
    row_bytes = stored.agg(F.sum("bytes") / F.sum("rows")).first()[0] or 0.0
    needed = F.greatest(F.ceil(F.least(F.col("bytes"), F.col("rows") * row_bytes) / file_bytes), F.lit(1))
    scattered = sizes.where(F.col("files") > needed).select(F.col(ZONE).alias("_zone"), needed.alias("_files"))
    # One row a zone: merged files are numbered through, zone by zone.
    through = F.sum("_files").over(Window.orderBy("_zone"))
    scattered = scattered.withColumn("_first", through - F.col("_files")).checkpoint()
    zones, merged_files = scattered.agg(F.count("*"), F.sum("_files")).first()
    if not zones:
        return 0
    same = F.col(ZONE).eqNullSafe(F.col("_zone"))
    old = files.join(scattered, same, "left_semi")
    trips = _read(spark, table, old)
    # Each merged file has a task of its own, which never sorts more rows than one file holds.
    number = F.col("_first") + F.pmod(F.xxhash64(*trips.columns), F.col("_files"))
    dealt = trips.join(F.broadcast(scattered), same).repartitionById(merged_files, number.cast("int")).select(trips.columns)
    merged = _store(dealt, table)
    if _digest(_read(spark, table, merged)) != _digest(trips):
        raise RuntimeError("Silver not compacted: the merged files differ from the old ones")
    _publish(files.join(scattered, same, "left_anti").unionByName(merged), table, before)
    return zones


def zone_folders(spark: SparkSession, table: str) -> DataFrame:
    """Rows and data files of each pickup zone, null for trips without a zone."""
    return listed_files(spark, table).groupBy(ZONE).agg(F.sum("rows").alias("rows"), F.count_distinct("path").alias("files"))


def unlisted_files(spark: SparkSession, table: str) -> DataFrame:
    """(path, length) of stored trip files that Silver no longer uses, or that a broken-off job left behind."""
    stored = list_files(spark, table, "").select(F.expr("substring(path, 2)").alias("path"), "length").where("path LIKE 'load=%'")
    return stored.join(listed_files(spark, table), "path", "left_anti")
