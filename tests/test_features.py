"""Market driver features, correlations, PCA and regime clustering."""

import math
import tracemalloc

import numpy as np
import pytest


def test_fuel_fill_example(spark):
    from gridlens.plans.market import fuel_hourly
    # Thursday 10, Friday 20, Monday 50, Tuesday 60.
    rows = [("gas_sap", "04/01/2024", 10.0), ("gas_sap", "05/01/2024", 20.0),
            ("gas_sap", "08/01/2024", 50.0), ("gas_sap", "09/01/2024", 60.0)]
    df = spark.createDataFrame(rows, "commodity string, price_date string, price double")
    out = fuel_hourly(df).orderBy("ts").collect()
    assert len(out) == 121
    assert sum(r.price is None for r in out) == 24
    daily = [r.price for r in out if r.ts.hour == 0]
    assert daily[0] is None and daily[1] == 10.0 and daily[4] == 20.0 and daily[5] == 50.0
    assert math.isclose(daily[2], 13.333333333, rel_tol=1e-6)
