"""Reading the input tables.

Every input is one Parquet dataset per table under a root folder. Timestamps
stored without a zone are read as wall-clock UTC instants, and NaN in double
columns is turned into NULL where a job asks for it, so that comparisons and
aggregates follow SQL null semantics (Spark orders NaN above every number).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INPUT_TABLES = (
    "sites", "weather_hourly", "spot_prices", "demand_actuals", "generation_outturn",
    "api_payloads", "fuel_prices", "holiday_calendar", "price_forecasts",
    "storage_assets", "run_log",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``, with naive timestamps as UTC instants."""
    df = spark.read.parquet(table_path(root, name))
    return as_utc_timestamps(df)


def as_utc_timestamps(df: DataFrame) -> DataFrame:
    casts = {
        f.name: F.col(f.name).cast("timestamp")
        for f in df.schema.fields
        if isinstance(f.dataType, T.TimestampNTZType)
    }
    return df.withColumns(casts) if casts else df


def nan_to_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def nans_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace NaN with NULL in the given (default: all double) columns."""
    if cols is None:
        cols = [f.name for f in df.schema.fields
                if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: nan_to_null(c) for c in cols}) if cols else df
