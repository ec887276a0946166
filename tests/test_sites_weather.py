"""Site registry, region weights and weather archive queries."""

import math
import re

import pytest
from gridlens.operators.series import spread_series
from gridlens.functions.parsing import plain_number



def test_numbers_between_any_white_space(spark):
    texts = spark.createDataFrame([("\t5.5\n",), (" 7 ",), ("5d",), ("1 2",)], "x string")
    assert [r[0] for r in texts.select(plain_number("x")).collect()] == [5.5, 7.0, None, None]


def test_interpolation_limit(spark):
    from gridlens.operators.series import interpolate_linear
    vals = [None, 0, None, None, None, None, 10, None, None, None]
    df = spark.createDataFrame([("k", i, None if v is None else float(v)) for i, v in enumerate(vals)],
                               "key string, ts int, x double")
    out = [r.x for r in interpolate_linear(df, ["x"], ["key"], limit=2).orderBy("ts").collect()]
    assert out == [None, 0.0, 2.0, 4.0, None, None, 10.0, 10.0, 10.0, None]


def test_rolling_requires_full_window(spark):
    from gridlens.operators.series import rolling_mean_std
    vals = [1, 2, 3, None, 5, 6, 7, 8]
    df = spark.createDataFrame([("k", i, None if v is None else float(v)) for i, v in enumerate(vals)],
                               "key string, ts int, x double")
    out = [r.roll_mean_2 for r in rolling_mean_std(df, "x", ["key"], size=2).orderBy("ts").collect()]
    assert out == [None, None, 1.5, 2.5, None, None, 5.5, 6.5]


def test_longest_run(spark):
    from gridlens.operators.series import longest_run
    df = spark.createDataFrame([("k", i, bool(v)) for i, v in enumerate([0, 1, 1, 0, 1, 1, 1])],
                               "key string, ts int, f boolean")
    assert longest_run(df, "f", ["key"]).collect()[0].longest_run == 3


def test_tasks_grow_with_the_rows_of_a_table(spark):
    rows = spark.range(1000).selectExpr("id % 100 as location_id")
    assert spread_series(rows, ["location_id"], rows=50).rdd.getNumPartitions() == 21
