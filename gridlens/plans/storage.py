"""What each price forecast is worth to a battery: daily optimal dispatch on the
forecast, settled at actual prices, against perfect foresight.

Complete days are assembled per (zone, strategy, day) as 24-hour arrays and
joined to the zone's assets; the dispatch program runs per group of days
with numpy (days are independent, so groups are split by year to spread
the work), and every summary is a Spark aggregation over daily results.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.dispatch import dispatch_days, settle
from ..sources.sinks import table_location, write_table
from ..sources.tables import read_table
from .market import latest_forecasts, load_hourly_prices

PERFECT_FORESIGHT = "perfect_foresight"
HOURS = 24

DAILY_COLUMNS = ("zone", "asset_id", "strategy", "day", "charge_mw", "discharge_mw", "profit", "volume_mwh")
SCHEDULE_SCHEMA = ("zone string, asset_id long, strategy string, day date, charge_mw array<double>, "
                   "discharge_mw array<double>, profit double, volume_mwh double, stored_mwh array<double>, "
                   "signal array<double>, actual array<double>, wear_cost_eur_mwh double")


def complete_days(spark: SparkSession, root: str) -> DataFrame:
    """(zone, strategy, day, signal, actual): days whose 24 hours have an actual price and the signal."""
    prices = load_hourly_prices(spark, root)
    fc = latest_forecasts(read_table(spark, root, "price_forecasts")).where(F.col("forecast").isNotNull())
    model_hours = fc.join(prices, ["zone", "ts"]).select(
        "zone", F.col("model").alias("strategy"), "ts", F.col("forecast").alias("signal"), F.col("price").alias("actual"))
    pf_hours = prices.select("zone", F.lit(PERFECT_FORESIGHT).alias("strategy"), "ts",
                             F.col("price").alias("signal"), F.col("price").alias("actual"))
    hours = model_hours.unionByName(pf_hours)
    days = hours.groupBy("zone", "strategy", F.to_date("ts").alias("day")).agg(
        F.array_sort(F.collect_list(F.struct(F.hour("ts").alias("h"), "signal", "actual"))).alias("_h"))
    days = days.where(F.size("_h") == HOURS)
    return days.select("zone", "strategy", "day", F.transform("_h", lambda s: s["signal"]).alias("signal"),
                       F.transform("_h", lambda s: s["actual"]).alias("actual"))


def _dispatch_group(pdf: pd.DataFrame) -> pd.DataFrame:
    first = pdf.iloc[0]
    power, energy = float(first["power_mw"]), float(first["energy_mwh"])
    eta, wear = float(first["round_trip_efficiency"]), float(first["wear_cost_eur_mwh"])
    signal = np.vstack(pdf["signal"].to_numpy())
    actual = np.vstack(pdf["actual"].to_numpy())
    charge, discharge = dispatch_days(signal, power, energy, eta, wear)
    profit = settle(actual, charge, discharge, wear)
    stored = np.cumsum(charge * np.sqrt(eta) - discharge / np.sqrt(eta), axis=1).clip(0.0, energy)  # rounding must not leave the limits
    return pd.DataFrame({
        "zone": pdf["zone"].to_numpy(), "asset_id": pdf["asset_id"].to_numpy(), "strategy": pdf["strategy"].to_numpy(),
        "day": pdf["day"].to_numpy(), "charge_mw": list(charge), "discharge_mw": list(discharge),
        "profit": profit, "volume_mwh": discharge.sum(axis=1), "stored_mwh": list(stored),
        "signal": pdf["signal"].to_numpy(), "actual": pdf["actual"].to_numpy(), "wear_cost_eur_mwh": wear})


def daily_schedules(days: DataFrame, assets: DataFrame) -> DataFrame:
    """Optimal hourly schedule, daily profit at actual prices and discharged volume per asset, with the prices behind them."""
    work = days.join(assets.select("zone", "asset_id", "power_mw", "energy_mwh", "round_trip_efficiency",
                                   "wear_cost_eur_mwh"), "zone")
    return work.groupBy("zone", "asset_id", "strategy", F.year("day")).applyInPandas(_dispatch_group, SCHEDULE_SCHEMA)


def load_daily(spark: SparkSession, root: str) -> DataFrame:
    assets = read_table(spark, root, "storage_assets")
    return daily_schedules(complete_days(spark, root), assets).select(*DAILY_COLUMNS)


def store_daily_value(daily: DataFrame, root: str) -> DataFrame:
    """Store the profit and volume of each day and return the stored rows, so that no schedule is computed twice."""
    return write_table(daily.select("zone", "asset_id", "strategy", "day", "profit", "volume_mwh"),
                       table_location(daily.sparkSession, "storage_daily_value", root))


def value_summary(daily: DataFrame) -> DataFrame:
    keys = ["zone", "asset_id", "day"]
    pf = daily.where(F.col("strategy") == PERFECT_FORESIGHT).select(*keys, F.col("profit").alias("_pf"))
    j = daily.join(pf, keys, "left")
    out = j.groupBy("zone", "asset_id", "strategy").agg(
        F.count("*").alias("n_days"), F.sum("profit").alias("total_profit"), F.avg("profit").alias("mean_daily_profit"),
        F.max("profit").alias("best_day_profit"), F.min("profit").alias("worst_day_profit"),
        F.sum("volume_mwh").alias("volume_mwh"), F.count_if(F.col("profit") > 0).alias("profitable_days"),
        F.sum("_pf").alias("_pf_total"))
    share = F.when(F.col("_pf_total") > 0, F.col("total_profit") / F.col("_pf_total")).otherwise(0.0)
    return out.select("zone", "asset_id", "strategy", "n_days", "total_profit", "mean_daily_profit",
                      "best_day_profit", "worst_day_profit", "volume_mwh", "profitable_days",
                      share.alias("capture_share"))


def storage_value_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per zone, asset and strategy: profit of dispatching on the forecast, against perfect foresight.

    Writes the daily schedule table and the daily profit table.
    """
    daily = load_daily(spark, root)
    stored = write_table(daily, table_location(spark, "storage_schedules", root))
    store_daily_value(stored, root)
    return value_summary(stored)


def schedule_hours(days: DataFrame, assets: DataFrame) -> DataFrame:
    """Every hour of every optimal schedule, with stored energy and cash flow at planned and actual prices."""
    hours = F.posexplode(F.arrays_zip("signal", "actual", "charge_mw", "discharge_mw", "stored_mwh")).alias("hour", "h")
    rows = daily_schedules(days, assets).select("zone", "asset_id", "strategy", "day", "wear_cost_eur_mwh", hours)
    charge, discharge = F.col("h.charge_mw"), F.col("h.discharge_mw")
    wear = F.col("wear_cost_eur_mwh") * (charge + discharge)
    return rows.select(
        "zone", "asset_id", "strategy", F.timestamp_add("HOUR", F.col("hour"), F.col("day").cast("timestamp")).alias("ts"),
        F.col("h.signal").alias("signal_price"), F.col("h.actual").alias("actual_price"),
        charge.alias("charge_mw"), discharge.alias("discharge_mw"), F.col("h.stored_mwh").alias("stored_mwh"),
        (F.col("h.signal") * (discharge - charge) - wear).alias("planned_eur"),
        (F.col("h.actual") * (discharge - charge) - wear).alias("settled_eur"))


def storage_schedule_detail(spark: SparkSession, root: str) -> DataFrame:
    """Hourly schedules of all batteries, built and planned, under every forecast strategy."""
    built, planned = read_table(spark, root, "storage_assets"), read_table(spark, root, "storage_candidates")
    columns = ["zone", "asset_id", "power_mw", "energy_mwh", "round_trip_efficiency", "wear_cost_eur_mwh"]
    assets = built.select(*columns).union(planned.join(built, "asset_id", "left_anti").select(*columns))
    return schedule_hours(complete_days(spark, root), assets)


def monthly_storage_value(spark: SparkSession, root: str) -> DataFrame:
    """Monthly profit and captured share per zone, asset and strategy; empty months are zero.

    Writes the daily profit table, from which the months are added up.
    """
    daily = store_daily_value(load_daily(spark, root), root)
    keys = ["zone", "asset_id", "day"]
    pf = daily.where(F.col("strategy") == PERFECT_FORESIGHT).select(*keys, F.col("profit").alias("_pf"))
    j = daily.join(pf, keys, "left").withColumn("month", F.trunc("day", "month"))
    per = j.groupBy("zone", "asset_id", "strategy", "month").agg(
        F.count("*").alias("n_days"), F.sum("profit").alias("profit"), F.sum("_pf").alias("perfect_profit"))
    bounds = daily.groupBy("zone").agg(F.trunc(F.min("day"), "month").alias("_a"), F.trunc(F.max("day"), "month").alias("_b"))
    combos = daily.select("zone", "asset_id", "strategy").distinct().join(bounds, "zone")
    spine = combos.select("zone", "asset_id", "strategy",
                          F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    out = spine.join(per, ["zone", "asset_id", "strategy", "month"], "left")
    out = out.select("zone", "asset_id", "strategy", "month",
                     F.coalesce("n_days", F.lit(0)).cast("long").alias("n_days"),
                     F.coalesce("profit", F.lit(0.0)).alias("profit"),
                     F.coalesce("perfect_profit", F.lit(0.0)).alias("perfect_profit"))
    return out.withColumn("capture_share", F.when(F.col("perfect_profit") > 0,
                                                  F.col("profit") / F.col("perfect_profit")).otherwise(0.0))


def cumulative_storage_value(spark: SparkSession, root: str) -> DataFrame:
    """Running total of daily profit per zone, asset and strategy."""
    daily = load_daily(spark, root).select("zone", "asset_id", "strategy", "day", "profit")
    w = Window.partitionBy("zone", "asset_id", "strategy").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_profit", F.sum("profit").over(w))
