"""Writing output tables.

A table is a folder of versions. Every write makes a new version, which counts from the moment its job
commits, so readers never see half a result, a failed write changes nothing, and frames returned
earlier keep their files. Tables are keyed by the input folder they were computed from, so reruns on the
same inputs continue their own tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import output_dir

MONTH, ZONE = "_month", "_zone"  # folders of merged tables


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, and the path as it knows it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _matches(spark: SparkSession, pattern: str) -> list[str]:
    file_system, path = _file_system(spark, pattern)
    return sorted(status.getPath().toString() for status in file_system.globStatus(path) or [])


def table_location(spark: SparkSession, name: str, source_root: str) -> str:
    file_system, path = _file_system(spark, source_root)
    tag = hashlib.sha1(file_system.makeQualified(path).toString().encode()).hexdigest()[:12]
    return f"{output_dir(spark, name)}/{tag}"


def versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the committed versions of a table, oldest first."""
    return [marker.rpartition("/")[0] for marker in _matches(spark, f"{path}/v*/_SUCCESS")]


def _write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    before = versions(df.sparkSession, path)
    number = int(before[-1].rpartition("/v")[2].split("-")[0]) + 1 if before else 0
    target = f"{path}/v{number:09d}-{uuid4().hex[:8]}"
    df.write.partitionBy(*partition_by or []).parquet(target)
    return target


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the new version of the table at ``path`` and return the stored rows."""
    target = _write_version(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(target).select(*df.columns)


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The last committed version of a table, or None before the first."""
    found = versions(spark, path)
    return spark.read.schema(schema).parquet(found[-1]) if found else None


def append_new(df: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None) -> DataFrame:
    """Add the rows whose ``keys`` are not stored yet and return all stored rows.

    Stored rows are never rewritten, and what an interrupted run did not commit is written by the next.
    """
    spark = df.sparkSession
    found = versions(spark, path)
    new = df
    if found:
        new = df.join(_read_all(spark, found, df).select(*keys).distinct(), keys, "left_anti").select(*df.columns)
    return _read_all(spark, [*found, _write_version(new, path, partition_by)], df)


def _read_all(spark: SparkSession, folders: list[str], like: DataFrame) -> DataFrame:
    """Rows of several folders, each of which may be partitioned or empty."""
    return reduce(DataFrame.union, (spark.read.schema(like.schema).parquet(folder).select(*like.columns) for folder in folders))


def merge_months(load: DataFrame, path: str, time: Column, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge ``load`` into a table kept by month and zone and return the whole table.

    Only the months of the load are read and written again: ``merge`` gets their stored and new rows
    together and resolves them. The current table is the newest version of every month.
    """
    spark = load.sparkSession

    def current() -> dict[str, str]:
        return {folder.rpartition("=")[2]: folder for version in versions(spark, path) for folder in _matches(spark, f"{version}/{MONTH}=*")}

    def read(folders: list[str]) -> DataFrame:
        return spark.read.option("recursiveFileLookup", True).schema(load.schema).parquet(*folders) if folders else load.limit(0)

    month = F.date_trunc("month", time).cast("date")
    stored = current()
    touched = {str(row[0]) for row in load.select(month).distinct().collect()}
    rows = load.unionByName(read([folder for value, folder in stored.items() if value in touched]))
    merged = merge(rows).withColumns({MONTH: month, ZONE: F.col("zone")})
    # Rebalancing puts a zone's month into few files and still splits large ones.
    _write_version(merged.hint("rebalance", MONTH, ZONE), path, [MONTH, ZONE])
    return read(list(current().values()))
