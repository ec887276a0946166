"""Shared market inputs: hourly prices, forecasts, demand, renewables and fuel.

Each function takes raw DataFrames and returns a cleaned, keyed series; the
queries in the other plan modules compose them. Each cleaning rule has a
DuckDB counterpart (the ``*_SQL`` fragments) used to test the queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import hour_floor, parse_date, parse_timestamp, settlement_time
from ..operators.dedup import latest_by
from ..operators.series import fill_hourly_grid, interpolate_linear, spread_series
from ..sources.tables import nan_to_null, read_table

# Forecast model names, in the column order of the wide forecast table.
FORECAST_MODELS = ("persistence_24h", "ridge", "decision_tree", "random_forest",
                   "gbt", "kernel_rff", "blend")

# --- DuckDB fragments over the raw tables, reused by the query oracles. -----

HOURLY_PRICES_SQL = """
hourly_prices AS (
  SELECT zone, ts, avg(price) AS price FROM (
    SELECT zone,
           date_trunc('hour', coalesce(try_strptime(datetime_utc, '%d/%m/%Y %H:%M'),
                                       try_strptime(datetime_utc, '%d/%m/%Y %H:%M:%S'),
                                       try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S'))) AS ts,
           CASE WHEN isnan(price_eur_mwhe) THEN NULL ELSE price_eur_mwhe END AS price
    FROM spot_prices)
  WHERE ts IS NOT NULL AND price IS NOT NULL
  GROUP BY zone, ts)"""

LATEST_FORECASTS_SQL = """
latest_forecasts AS (
  SELECT zone, delivery_start AS ts, model, model_category, forecast FROM (
    SELECT zone, delivery_start, model, model_category,
           CASE WHEN isnan(forecast_eur_mwhe) THEN NULL ELSE forecast_eur_mwhe END AS forecast,
           row_number() OVER (PARTITION BY zone, delivery_start, model
                              ORDER BY issued_at DESC,
                                       CASE WHEN isnan(forecast_eur_mwhe) THEN NULL ELSE forecast_eur_mwhe END
                                       DESC NULLS LAST) AS rn
    FROM price_forecasts)
  WHERE rn = 1)"""

PAIRS_SQL = HOURLY_PRICES_SQL + "," + LATEST_FORECASTS_SQL + """,
pairs AS (
  SELECT f.zone, f.ts, f.model, f.model_category, p.price AS y, f.forecast AS yhat,
         p.price - f.forecast AS e
  FROM latest_forecasts f JOIN hourly_prices p ON f.zone = p.zone AND f.ts = p.ts
  WHERE f.forecast IS NOT NULL)"""

CURRENT_OUTTURN_SQL = """
current_outturn AS (
  SELECT zone, start_time, psr_type, settlement_date, settlement_period, quantity_mw, published_at FROM (
    SELECT *, row_number() OVER (PARTITION BY zone, start_time, psr_type
                                 ORDER BY published_at DESC, quantity_mw DESC NULLS LAST) AS rn
    FROM (SELECT zone, start_time, psr_type, settlement_date, settlement_period, published_at,
                 CASE WHEN isnan(quantity_mw) THEN NULL ELSE quantity_mw END AS quantity_mw
          FROM generation_outturn))
  WHERE rn = 1)"""

RENEWABLES_HOURLY_SQL = CURRENT_OUTTURN_SQL + """,
renewables_hourly AS (
  SELECT zone, date_trunc('hour', start_time) AS ts,
         avg(on_mw + off_mw) AS wind_mw, avg(solar) AS solar_mw
  FROM (SELECT zone, start_time,
               max(quantity_mw) FILTER (WHERE psr_type = 'Wind Onshore') AS on_mw,
               max(quantity_mw) FILTER (WHERE psr_type = 'Wind Offshore') AS off_mw,
               max(quantity_mw) FILTER (WHERE psr_type = 'Solar') AS solar
        FROM current_outturn GROUP BY zone, start_time)
  GROUP BY zone, date_trunc('hour', start_time))"""

DEMAND_HOURLY_SQL = """
demand_parsed AS (
  SELECT zone, date_trunc('hour', d + (settlement_period - 1) * INTERVAL 30 MINUTE) AS ts,
         CASE WHEN isnan(nd) THEN NULL ELSE nd END AS nd
  FROM (SELECT zone, settlement_period, nd,
               coalesce(try_strptime(trim(settlement_date), '%Y-%m-%d'),
                        try_strptime(trim(settlement_date), '%d/%m/%Y'),
                        try_strptime(trim(settlement_date), '%d-%b-%Y')) AS d
        FROM demand_actuals)
  WHERE d IS NOT NULL AND settlement_period BETWEEN 1 AND 50),
demand_buckets AS (
  SELECT zone, ts, avg(nd) AS demand_mw, count(nd) AS n_obs FROM demand_parsed GROUP BY zone, ts),
demand_hourly AS (
  SELECT g.zone, g.ts, b.demand_mw, coalesce(b.n_obs, 0) AS n_obs
  FROM (SELECT zone, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
        FROM demand_buckets GROUP BY zone) g
  LEFT JOIN demand_buckets b ON g.zone = b.zone AND g.ts = b.ts)"""


# --- Spark building blocks -------------------------------------------------

def hourly_prices(spot_prices: DataFrame) -> DataFrame:
    """(zone, ts, price): parsed hour, null and NaN prices dropped, repeats averaged."""
    parsed = spot_prices.select(
        "zone",
        hour_floor(parse_timestamp("datetime_utc")).alias("ts"),
        nan_to_null("price_eur_mwhe").alias("price"))
    return (parsed.where(F.col("ts").isNotNull() & F.col("price").isNotNull())
            .groupBy("zone", "ts").agg(F.avg("price").alias("price")))


def load_hourly_prices(spark: SparkSession, root: str) -> DataFrame:
    return hourly_prices(read_table(spark, root, "spot_prices"))


def latest_forecasts(price_forecasts: DataFrame) -> DataFrame:
    """(zone, ts, model, model_category, forecast) from the latest issue of each forecast."""
    clean = price_forecasts.withColumn("forecast", nan_to_null("forecast_eur_mwhe"))
    # The category travels with the chosen issue: pack it behind the value.
    packed = clean.withColumn("_val", F.struct(F.col("forecast").alias("f"),
                                               F.col("model_category").alias("c")))
    latest = latest_by(packed, ["zone", "delivery_start", "model"], "issued_at", ["_val"],
                       keep_version=False)
    return latest.select("zone", F.col("delivery_start").alias("ts"), "model",
                         F.col("_val.c").alias("model_category"),
                         F.col("_val.f").alias("forecast"))


def forecast_pairs(prices: DataFrame, forecasts: DataFrame) -> DataFrame:
    """(zone, ts, model, model_category, y, yhat, e) where both price and forecast exist."""
    return (forecasts.where(F.col("forecast").isNotNull())
            .join(prices, ["zone", "ts"], "inner")
            .select("zone", "ts", "model", "model_category",
                    F.col("price").alias("y"), F.col("forecast").alias("yhat"),
                    (F.col("price") - F.col("forecast")).alias("e")))


def load_pairs(spark: SparkSession, root: str) -> DataFrame:
    prices = load_hourly_prices(spark, root)
    forecasts = latest_forecasts(read_table(spark, root, "price_forecasts"))
    return forecast_pairs(prices, forecasts)


def current_outturn(generation_outturn: DataFrame) -> DataFrame:
    """Latest publication per (zone, start_time, psr_type); ties take the largest quantity."""
    clean = generation_outturn.withColumn("quantity_mw", nan_to_null("quantity_mw"))
    packed = clean.withColumn("_row", F.struct(
        F.col("quantity_mw").alias("q"), F.col("settlement_date").alias("d"),
        F.col("settlement_period").alias("p")))
    latest = latest_by(packed, ["zone", "start_time", "psr_type"], "published_at", ["_row"])
    return latest.select("zone", "start_time", "psr_type",
                         F.col("_row.d").alias("settlement_date"),
                         F.col("_row.p").alias("settlement_period"),
                         F.col("_row.q").alias("quantity_mw"), "published_at")


def renewables_hourly(current: DataFrame) -> DataFrame:
    """(zone, ts, wind_mw, solar_mw): onshore + offshore per half hour, hourly means."""
    half = (current.groupBy("zone", "start_time").agg(
        F.max(F.when(F.col("psr_type") == "Wind Onshore", F.col("quantity_mw"))).alias("on"),
        F.max(F.when(F.col("psr_type") == "Wind Offshore", F.col("quantity_mw"))).alias("off"),
        F.max(F.when(F.col("psr_type") == "Solar", F.col("quantity_mw"))).alias("solar")))
    return (half.groupBy("zone", hour_floor(F.col("start_time")).alias("ts"))
            .agg(F.avg(F.col("on") + F.col("off")).alias("wind_mw"),
                 F.avg("solar").alias("solar_mw")))


def load_renewables_hourly(spark: SparkSession, root: str) -> DataFrame:
    # Shuffled once, by zone: publications, half hours and hours are then resolved in the same task.
    return renewables_hourly(current_outturn(spread_series(read_table(spark, root, "generation_outturn"), ["zone"])))


def demand_hourly(demand_actuals: DataFrame) -> DataFrame:
    """(zone, ts, demand_mw, n_obs) on a complete hourly grid per zone."""
    date = parse_date("settlement_date")
    period = F.col("settlement_period")
    parsed = (demand_actuals
              .select("zone", date.alias("d"), period.alias("p"), nan_to_null("nd").alias("nd"))
              .where(F.col("d").isNotNull() & F.col("p").between(1, 50))
              .select("zone", hour_floor(settlement_time(F.col("d"), F.col("p"))).alias("ts"), "nd"))
    buckets = parsed.groupBy("zone", "ts").agg(F.avg("nd").alias("demand_mw"),
                                               F.count("nd").alias("n_obs"))
    grid = fill_hourly_grid(buckets, ["zone"])
    return grid.select("zone", "ts", "demand_mw",
                       F.coalesce("n_obs", F.lit(0)).cast("long").alias("n_obs"))


def load_demand_hourly(spark: SparkSession, root: str) -> DataFrame:
    return demand_hourly(read_table(spark, root, "demand_actuals"))


def fuel_hourly(fuel_prices: DataFrame) -> DataFrame:
    """(commodity, ts, price): daily prices known a day later, filled and repeated hourly.

    Each observed date takes the previous observation's price, calendar days
    in between are filled linearly, and every day is repeated at 00:00 to
    23:00 except the last day, which yields only 00:00.
    """
    obs = (fuel_prices
           .select("commodity", F.to_date(F.try_to_timestamp(F.trim("price_date"), F.lit("dd/MM/yyyy"))).alias("day"),
                   nan_to_null("price").alias("price"))
           .where(F.col("day").isNotNull() & F.col("price").isNotNull())
           .groupBy("commodity", "day").agg(F.avg("price").alias("price")))
    from pyspark.sql import Window
    w = Window.partitionBy("commodity").orderBy("day")
    shifted = obs.withColumn("price", F.lag("price", 1).over(w))
    bounds = shifted.groupBy("commodity").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = bounds.select("commodity", "last",
                         F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("day"))
    daily = days.join(shifted, ["commodity", "day"], "left")
    daily = interpolate_linear(daily, ["price"], ["commodity"], ts="day")
    hours = daily.select("commodity", "price", "day", "last",
                         F.explode(F.sequence(F.lit(0), F.when(F.col("day") == F.col("last"), 0)
                                              .otherwise(23))).alias("h"))
    return hours.select("commodity",
                        F.timestamp_add("HOUR", F.col("h"), F.col("day").cast("timestamp")).alias("ts"),
                        "price")


def load_fuel_hourly(spark: SparkSession, root: str) -> DataFrame:
    return fuel_hourly(read_table(spark, root, "fuel_prices"))


def fuel_columns(fuel: DataFrame) -> DataFrame:
    """(ts, gas_price, carbon_price) from the hourly fuel series."""
    return (fuel.groupBy("ts").agg(
        F.max(F.when(F.col("commodity") == "gas_sap", F.col("price"))).alias("gas_price"),
        F.max(F.when(F.col("commodity") == "carbon_allowance", F.col("price"))).alias("carbon_price")))


def holiday_dates(holiday_calendar: DataFrame) -> DataFrame:
    return holiday_calendar.select(F.col("holiday_date").alias("date")).distinct()
