"""The hourly market feature table: prices aligned with demand, weather-based wind
and solar estimates, published forecasts and fuel costs, with lagged,
rolling and calendar features per zone.

One lazy plan of equi-joins on (zone, hour), per-zone windows and
projections; the only fitted pieces are the wind and solar estimates, solved per zone from Gram
matrices, each hour by a model that has seen earlier hours only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import hour_floor
from ..operators.series import forward_fill, rolling_mean_std
from ..sources.sinks import table_location, write_table
from ..sources.tables import read_table
from .ingest import generation_forecasts, load_demand_series
from .market import (fuel_columns, holiday_dates, load_fuel_hourly, load_hourly_prices,
                     load_renewables_hourly)
from .models import ridge_fit_predict
from .prices import calendar_columns, with_holiday_flag
from .weather import load_zone_weather

CORE_FEATURES = ("residual_load", "resload_roll_mean_24", "resload_roll_std_24", "gas_price", "co2_price",
                 "theoretical_cost", "cost_load_interaction", "wind_predicted_mw", "solar_predicted_mw",
                 "demand_mw", "price_lag_24", "price_lag_168", "price_roll_mean_24", "hour_sin", "hour_cos",
                 "is_holiday", "is_weekend")
OPTIONAL_FEATURES = ("wind_forecast_da_mw", "solar_forecast_da_mw", "wind_forecast_error",
                     "solar_forecast_error", "residual_load_da")

WIND_ESTIMATE_INPUTS = ("wind_speed_100m", "ws100_sq", "ws100_cube", "wind_speed_10m", "wind_gusts",
                        "dir_sin", "dir_cos")
SOLAR_ESTIMATE_INPUTS = ("ghi", "dni", "cloud_cover", "temperature", "hour_sin", "hour_cos")
CARBON_FACTOR = 0.5


def generation_estimates(weather: DataFrame, outturn: DataFrame, folds: int = 5, path: str | None = None) -> DataFrame:
    """(zone, ts, wind_predicted_mw, solar_predicted_mw) from zone weather.

    Ridge models map weather to wind and solar outturn. A zone's hours are cut into stretches of time,
    and each of the last ``folds`` is estimated by a model fitted on all earlier ones, so later outturn changes no estimate.
    The first stretch has none. Weather variables a zone lacks are imputed with their fitted mean.
    The models read the hours five times; with a ``path`` they are stored there instead of joined and sorted each time.
    """
    cal = calendar_columns()
    rows = weather.join(outturn, ["zone", "ts"], "left").withColumns({
        "ws100_sq": F.col("wind_speed_100m") ** 2, "ws100_cube": F.col("wind_speed_100m") ** 3,
        "dir_sin": F.sin(F.radians("wind_direction")), "dir_cos": F.cos(F.radians("wind_direction")),
        "hour_sin": cal["hour_sin"], "hour_cos": cal["hour_cos"]})
    w = Window.partitionBy("zone").orderBy("ts")
    rows = rows.withColumns({"_pos": F.row_number().over(w), "_n": F.count("*").over(Window.partitionBy("zone"))})
    own = F.floor((F.col("_pos") - 1) * (folds + 1) / F.col("_n")).cast("int")
    rows = rows.withColumn("_own", own).select("zone", "ts", "wind_mw", "solar_mw", "_own", *dict.fromkeys(WIND_ESTIMATE_INPUTS + SOLAR_ESTIMATE_INPUTS))
    rows = write_table(rows, path) if path else rows
    rows = rows.withColumn("_fold", F.explode(F.sequence(F.greatest("_own", F.lit(1)), F.lit(folds))))
    earlier = F.col("_own") < F.col("_fold")
    rows = ridge_fit_predict(rows, ["zone", "_fold"], WIND_ESTIMATE_INPUTS, "wind_mw", earlier, name="_wind")
    rows = ridge_fit_predict(rows, ["zone", "_fold"], SOLAR_ESTIMATE_INPUTS, "solar_mw", earlier, name="_solar")
    estimate = lambda c: F.when(F.col(c).isNotNull(), F.greatest(F.col(c), F.lit(0.0)))
    return rows.where(~earlier).select("zone", "ts", estimate("_wind").alias("wind_predicted_mw"),
                                      estimate("_solar").alias("solar_predicted_mw"))


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    prices = load_hourly_prices(spark, root)
    demand = load_demand_series(spark, root).where(F.col("demand_forecast_mw").isNotNull()).select(
        "zone", "ts", F.col("demand_forecast_mw").alias("demand_mw"))
    # Zone weather and the fitted estimates are written once: both are read by several
    # stages of this plan, and a stored table cuts their long lineage.
    weather = write_table(load_zone_weather(spark, root), table_location(spark, "zone_weather", root))
    hours = table_location(spark, "generation_hours", root)
    estimates = write_table(generation_estimates(weather, load_renewables_hourly(spark, root), path=hours),
                            table_location(spark, "generation_estimates", root))
    fuel = fuel_columns(load_fuel_hourly(spark, root)).withColumnRenamed("carbon_price", "co2_price")
    aligned = prices.join(demand, ["zone", "ts"]).join(estimates, ["zone", "ts"]).join(fuel, "ts")

    payloads = read_table(spark, root, "api_payloads")
    gen_fc = (generation_forecasts(payloads).groupBy("zone", hour_floor(F.col("start_time")).alias("ts"))
              .agg(F.avg("wind_forecast_da_mw").alias("wind_forecast_da_mw"),
                   F.avg("solar_forecast_da_mw").alias("solar_forecast_da_mw")))
    aligned = forward_fill(aligned.join(gen_fc, ["zone", "ts"], "left"), ["wind_forecast_da_mw", "solar_forecast_da_mw"], ["zone"])

    w = Window.partitionBy("zone").orderBy("ts")
    rl = F.col("demand_mw") - (F.col("wind_predicted_mw") + F.col("solar_predicted_mw"))
    cost = F.col("gas_price") + CARBON_FACTOR * F.col("co2_price")
    out = aligned.withColumns({"residual_load": rl, "theoretical_cost": cost,
                               "price_lag_24": F.lag("price", 24).over(w),
                               "price_lag_168": F.lag("price", 168).over(w)})
    out = out.withColumn("cost_load_interaction", F.col("theoretical_cost") * F.col("residual_load"))
    out = rolling_mean_std(out, "residual_load", ["zone"], size=24, gap=1, prefix="resload_roll")
    out = rolling_mean_std(out, "price", ["zone"], size=24, gap=1, prefix="price_roll").drop("price_roll_std_24")
    cal = calendar_columns()
    out = out.withColumns({"hour_sin": cal["hour_sin"], "hour_cos": cal["hour_cos"], "is_weekend": cal["is_weekend"]})
    out = with_holiday_flag(out, holiday_dates(read_table(spark, root, "holiday_calendar")))
    out = out.withColumns({
        "wind_forecast_error": F.col("wind_predicted_mw") - F.col("wind_forecast_da_mw"),
        "solar_forecast_error": F.col("solar_predicted_mw") - F.col("solar_forecast_da_mw"),
        "residual_load_da": F.col("demand_mw") - (F.col("wind_forecast_da_mw") + F.col("solar_forecast_da_mw"))})
    for c in CORE_FEATURES:
        out = out.where(F.col(c).isNotNull())
    return out.select("zone", "ts", "price", *CORE_FEATURES, *OPTIONAL_FEATURES)


def market_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The hourly feature table per zone (17 core features, 5 optional ones), written as a table."""
    return write_table(build_feature_table(spark, root), table_location(spark, "market_features", root))
