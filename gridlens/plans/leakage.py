"""Leakage audit: which features were really known a day ahead of delivery.

Each feature carries a declared lineage: the time its inputs became
available, computed per row from the data (forecast request times, fuel
observation dates, the hour that a lag or the weather refers to). A feature is 'late' on a row when that time is after delivery
minus the horizon; features without a lineage are 'undeclared'.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import hour_floor
from ..sources.payloads import iso_timestamp, json_records
from ..sources.tables import nan_to_null, read_table
from .feature_table import CORE_FEATURES, OPTIONAL_FEATURES
from .ingest import DEMAND_RECORD, GENERATION_RECORD, load_demand_series
from .market import load_hourly_prices

HORIZON_HOURS = 24

# Declared inputs of each feature of the market feature table.
LINEAGE = (
    ("residual_load", "demand forecast, wind and solar estimates of the hour"),
    ("resload_roll_mean_24", "residual load of the previous 24 hours"),
    ("resload_roll_std_24", "residual load of the previous 24 hours"),
    ("gas_price", "daily gas price, latest observation before the day"),
    ("co2_price", "daily carbon price, latest observation before the day"),
    ("theoretical_cost", "gas and carbon prices"),
    ("cost_load_interaction", "gas and carbon prices, residual load of the hour"),
    ("wind_predicted_mw", "weather of the hour"),
    ("solar_predicted_mw", "weather of the hour"),
    ("demand_mw", "published demand forecast as requested, or demand a day earlier"),
    ("price_lag_24", "price 24 hours earlier"),
    ("price_lag_168", "price 168 hours earlier"),
    ("price_roll_mean_24", "prices of the previous 24 hours"),
    ("hour_sin", "calendar"), ("hour_cos", "calendar"), ("is_holiday", "calendar"), ("is_weekend", "calendar"),
    ("wind_forecast_da_mw", "published wind forecast, as requested"),
    ("solar_forecast_da_mw", "published solar forecast, as requested"),
    ("wind_forecast_error", "weather of the hour, published wind forecast"),
    ("solar_forecast_error", "weather of the hour, published solar forecast"),
    ("residual_load_da", "published demand, wind and solar forecasts"),
)
ALWAYS_KNOWN = "0001-01-01 00:00:00"


def _fuel_availability(fuel_prices: DataFrame, commodity: str) -> DataFrame:
    """(day, available_at): one day after the latest observation strictly before the day."""
    obs = (fuel_prices.where((F.col("commodity") == commodity) & nan_to_null("price").isNotNull())
           .select(F.to_date(F.try_to_timestamp(F.trim("price_date"), F.lit("dd/MM/yyyy"))).alias("obs"))
           .where(F.col("obs").isNotNull()).distinct())
    bounds = obs.agg(F.min("obs").alias("a"), F.max("obs").alias("b"))
    days = bounds.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 DAY"))).alias("day"))
    days = days.join(obs.withColumn("day", F.col("obs")), "day", "left").withColumn("commodity", F.lit(commodity))
    w = Window.partitionBy("commodity").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("day", F.timestamp_add("DAY", F.lit(1), F.last("obs", ignorenulls=True).over(w)
                                              .cast("timestamp")).alias("available_at"))


def _requested(payloads: DataFrame, endpoint: str, record: T.StructType, value: str) -> DataFrame:
    """Records of a published forecast that hold a value, with their hour ``ts``."""
    rows = json_records(payloads, endpoint, record).where(nan_to_null(value).isNotNull())
    return rows.withColumn("ts", hour_floor(iso_timestamp("startTime")))


def _latest(*columns: str) -> Column:
    """When all inputs are known; NULL if one is missing."""
    return F.when(reduce(Column.__and__, (F.col(c).isNotNull() for c in columns)), F.greatest(*columns))


def availability_table(spark: SparkSession, root: str) -> DataFrame:
    """Per priced (zone, ts): the time each feature's inputs became available (NULL when the feature is absent)."""
    payloads = read_table(spark, root, "api_payloads")
    generation = _requested(payloads, "generation_forecast", GENERATION_RECORD, "quantity").groupBy("zone", "ts").agg(
        F.min(F.when(F.col("psrType").startswith("Wind"), F.col("requested_at"))).alias("wind_forecast_da_mw"),
        F.min(F.when(F.col("psrType") == "Solar", F.col("requested_at"))).alias("solar_forecast_da_mw"))
    published = _requested(payloads, "demand_forecast", DEMAND_RECORD, "nationalDemand").groupBy("zone", "ts").agg(
        F.min("requested_at").alias("demand_requested"))
    demand = load_demand_series(spark, root).where(F.col("demand_forecast_mw").isNotNull()).select("zone", "ts", "source")
    fuel = read_table(spark, root, "fuel_prices")
    gas = _fuel_availability(fuel, "gas_sap").withColumnRenamed("available_at", "gas_price")
    co2 = _fuel_availability(fuel, "carbon_allowance").withColumnRenamed("available_at", "co2_price")
    rows = (load_hourly_prices(spark, root).join(demand, ["zone", "ts"], "left").join(published, ["zone", "ts"], "left")
            .join(generation, ["zone", "ts"], "left").withColumn("day", F.to_date("ts"))
            .join(gas, "day", "left").join(co2, "day", "left"))
    # A published forecast carried forward over gaps keeps the time of its source.
    carry = Window.partitionBy("zone").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({c: F.last(c, ignorenulls=True).over(carry) for c in ("wind_forecast_da_mw", "solar_forecast_da_mw")})
    earlier = lambda hours: F.timestamp_add("HOUR", F.lit(-hours), "ts")
    rows = rows.withColumns({
        "price_lag_24": earlier(24), "price_lag_168": earlier(168), "price_roll_mean_24": earlier(1),
        "resload_roll_mean_24": earlier(1), "resload_roll_std_24": earlier(1),
        "wind_predicted_mw": F.col("ts"), "solar_predicted_mw": F.col("ts"), "theoretical_cost": _latest("gas_price", "co2_price"),
        "demand_mw": F.when(F.col("source") == "forecast", F.col("demand_requested")).when(F.col("source").isNotNull(), earlier(24)),
        **{c: F.lit(ALWAYS_KNOWN).cast("timestamp") for c, inputs in LINEAGE if inputs == "calendar"}})
    rows = rows.withColumns({
        "residual_load": _latest("demand_mw", "wind_predicted_mw"),
        "wind_forecast_error": _latest("wind_predicted_mw", "wind_forecast_da_mw"),
        "solar_forecast_error": _latest("solar_predicted_mw", "solar_forecast_da_mw"),
        "residual_load_da": _latest("demand_mw", "wind_forecast_da_mw", "solar_forecast_da_mw")})
    rows = rows.withColumn("cost_load_interaction", _latest("theoretical_cost", "residual_load"))
    return rows.select("zone", "ts", *(c for c, _ in LINEAGE))


def leakage_audit(avail: DataFrame, features, horizon_hours: int = HORIZON_HOURS, lineage=LINEAGE) -> DataFrame:
    declared = dict(lineage)
    cutoff = F.timestamp_add("HOUR", F.lit(-horizon_hours), "ts")
    aggs = []
    for f in features:
        if f in declared and f in avail.columns:
            aggs += [F.count(f).alias(f"n_{f}"), F.count_if(F.col(f) > cutoff).alias(f"late_{f}")]
    stats = avail.agg(*aggs, F.count("*").alias("_rows"))
    entries = []
    for f in features:
        if f in declared and f in avail.columns:
            entries.append(F.struct(F.lit(f).alias("feature"), F.lit(declared[f]).alias("inputs"),
                                    F.col(f"n_{f}").alias("n_rows"), F.col(f"late_{f}").alias("n_late")))
        else:
            entries.append(F.struct(F.lit(f).alias("feature"), F.lit(None).cast("string").alias("inputs"),
                                    F.col("_rows").alias("n_rows"), F.lit(None).cast("long").alias("n_late")))
    out = stats.select(F.inline(F.array(*entries)))
    return out.withColumn("verdict", F.when(F.col("inputs").isNull(), "undeclared")
                          .when(F.col("n_late") > 0, "late").otherwise("known"))


def feature_leakage_audit(spark: SparkSession, root: str, horizon_hours: int = HORIZON_HOURS) -> DataFrame:
    """Rows per feature of the market feature table whose inputs were not yet known ``horizon_hours`` before delivery."""
    return leakage_audit(availability_table(spark, root), [*CORE_FEATURES, *OPTIONAL_FEATURES], horizon_hours)
