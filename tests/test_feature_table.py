"""The hourly market feature table."""

from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from gridlens.plans import feature_table as FT
from gridlens.plans.market import load_hourly_prices


def test_core_features_complete_and_keys_unique(spark, root):
    df = FT.market_feature_table(spark, root)
    n = df.count()
    assert n > 0
    assert df.select("zone", "ts").distinct().count() == n
    for c in FT.CORE_FEATURES:
        assert df.where(F.col(c).isNull()).count() == 0


def test_derived_columns(spark, root):
    pdf = FT.market_feature_table(spark, root).toPandas()
    assert (pdf["theoretical_cost"] - (pdf["gas_price"] + 0.5 * pdf["co2_price"])).abs().max() < 1e-9
    assert (pdf["residual_load"] - (pdf["demand_mw"] - pdf["wind_predicted_mw"] - pdf["solar_predicted_mw"])).abs().max() < 1e-6
    # Without a gap in the day before, 24 rows earlier is 24 hours earlier.
    prices = load_hourly_prices(spark, root).toPandas().set_index(["zone", "ts"])["price"]
    pdf = pdf.sort_values(["zone", "ts"])
    steady = pdf[pdf.groupby("zone")["ts"].diff(24) == pd.Timedelta(days=1)]
    earlier = [prices[z, t - pd.Timedelta(days=1)] for z, t in zip(steady["zone"], steady["ts"])]
    assert len(steady) and abs(steady["price_lag_24"] - earlier).max() < 1e-9


def test_estimates_know_only_earlier_outturn(spark):
    # Made-up weather of two zones; only one has outturn, and its last hours break the pattern.
    hours = [datetime(2024, 1, 1) + timedelta(hours=i) for i in range(500)]
    names = ["wind_speed_100m", "wind_speed_10m", "wind_gusts", "wind_direction", "ghi", "dni", "cloud_cover", "temperature"]
    weather = spark.createDataFrame([(z, t, float(i % 17), 1.0, 1.0, 90.0, float(i % 24), 0.0, 0.0, 5.0) for z in "AB" for i, t in enumerate(hours)],
                                    "zone string, ts timestamp, " + ", ".join(f"{n} double" for n in names))
    outturn = spark.createDataFrame([("A", t, 10.0 * (i % 17) if i < 400 else 9999.0, float(i % 24)) for i, t in enumerate(hours)],
                                    "zone string, ts timestamp, wind_mw double, solar_mw double")
    rows = FT.generation_estimates(weather, outturn).toPandas()
    assert len(rows) == 832 and rows.ts.min() == hours[84] and rows[rows.zone == "B"][["wind_predicted_mw", "solar_predicted_mw"]].isna().all(axis=None)
    known = rows[rows.zone == "A"].sort_values("ts")
    # The last stretch starts at hour 417; the one before it holds the first odd hours, which its own estimates don't know.
    assert abs(known["wind_predicted_mw"].to_numpy()[:333] - [10.0 * (i % 17) for i in range(84, 417)]).max() < 20


def test_stored_hours_are_not_sorted_again(spark, tmp_path):
    weather = spark.createDataFrame([], "zone string, ts timestamp, " + ", ".join(
        f"{n} double" for n in ("wind_speed_100m", "wind_speed_10m", "wind_gusts", "wind_direction", "ghi", "dni", "cloud_cover", "temperature")))
    outturn = spark.createDataFrame([], "zone string, ts timestamp, wind_mw double, solar_mw double")
    found = FT.generation_estimates(weather, outturn, path=str(tmp_path / "hours"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "SortMergeJoin" not in plan and found.isEmpty()
