"""Inventory and completeness of the input datasets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import INPUT_TABLES, table_path


def _stored_bytes(spark: SparkSession, path: str) -> int | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    return int(fs.getContentSummary(hpath).getLength())


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception:
        return None


def manifest(spark: SparkSession, root: str, expected=INPUT_TABLES) -> DataFrame:
    """Presence, row count, column count and stored bytes of each expected dataset.

    Row counts come from one aggregate per dataset, unioned into one job;
    sizes come from file-system metadata.
    """
    parts = []
    for name in expected:
        path = table_path(root, name)
        df = _try_read(spark, path)
        if df is None:
            parts.append(spark.createDataFrame(
                [(name, False, None, None, None)],
                "dataset string, present boolean, n_rows long, n_columns int, bytes long"))
            continue
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("dataset"), F.lit(True).alias("present"), "n_rows",
            F.lit(len(df.columns)).alias("n_columns"),
            F.lit(_stored_bytes(spark, path)).cast("long").alias("bytes")))
    return reduce(DataFrame.unionByName, parts)


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    return manifest(spark, root)


def missing_profile(spark: SparkSession, root: str, tables=INPUT_TABLES) -> DataFrame:
    """Nulls (and NaN in floating columns) per column of each dataset, one pass per dataset."""
    parts = []
    for name in tables:
        df = _try_read(spark, table_path(root, name))
        if df is None:
            continue
        aggs = [F.count(F.lit(1)).alias("_n")]
        for i, f in enumerate(df.schema.fields):
            c = F.col(f"`{f.name}`")
            missing = c.isNull()
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                missing = missing | F.isnan(c)
            aggs.append(F.count_if(missing).alias(f"_m{i}"))
        counts = df.agg(*aggs)
        entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("n_missing"))
                            for i, f in enumerate(df.schema.fields)])
        parts.append(counts.select(F.lit(name).alias("dataset"), F.col("_n").alias("n_rows"), F.inline(entries)))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("dataset", "column_name", "n_rows", "n_missing",
                      F.when(F.col("n_rows") > 0, 100.0 * F.col("n_missing") / F.col("n_rows")).alias("pct_missing"))


def source_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    return missing_profile(spark, root)
