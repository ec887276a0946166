"""Profiles, samples, splits and features of hourly price series per zone."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.metrics import (corrected_kurtosis, corrected_skewness, finite,
                                 regression_metric_columns)
from ..operators.series import fill_hourly_grid, rolling_mean_std
from ..sources.tables import read_table
from .market import HOURLY_PRICES_SQL, holiday_dates, load_hourly_prices

ZONE = ["zone"]


def by_time():
    return Window.partitionBy("zone").orderBy("ts")


def whole_zone():
    return Window.partitionBy("zone")


# Price bands, right-closed, with their upper bounds (the last is open).
PRICE_BANDS = (("Negative", 0.0), ("Low", 30.0), ("Normal", 60.0), ("Elevated", 100.0),
               ("High", 150.0), ("Spike", None))


def _positions(prices: DataFrame) -> DataFrame:
    """Adds 1-based ``position`` and the zone's row count ``n``."""
    return prices.withColumns({"position": F.row_number().over(by_time()),
                               "n": F.count("*").over(whole_zone())})


# --- persistence -----------------------------------------------------------

def persistence_pairs(prices: DataFrame, hours: int = 24) -> DataFrame:
    """Each hour's price paired with the same zone's price ``hours`` earlier."""
    earlier = prices.select("zone", F.timestamp_add("HOUR", F.lit(hours), "ts").alias("ts"),
                            F.col("price").alias("yhat"))
    return prices.withColumnRenamed("price", "y").join(earlier, ["zone", "ts"], "inner")


def persistence_skill(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, MAE and R2 of the same-hour-yesterday forecast per zone."""
    pairs = persistence_pairs(load_hourly_prices(spark, root))
    return pairs.groupBy("zone").agg(*regression_metric_columns())


PERSISTENCE_SKILL_SQL = "WITH" + HOURLY_PRICES_SQL + """
SELECT a.zone, count(*) AS n,
       sqrt(avg((a.price - b.price) ^ 2)) AS rmse,
       avg(abs(a.price - b.price)) AS mae,
       1 - sum((a.price - b.price) ^ 2) / nullif(var_pop(a.price) * count(*), 0) AS r2
FROM hourly_prices a JOIN hourly_prices b ON a.zone = b.zone AND a.ts = b.ts + INTERVAL 24 HOUR
GROUP BY a.zone"""


def price_lag_correlation(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Pearson correlation of price with its value ``hours`` earlier, by time."""
    pairs = persistence_pairs(load_hourly_prices(spark, root), hours)
    return pairs.groupBy("zone").agg(F.count("*").alias("n"),
                                     finite(F.corr("y", "yhat")).alias("corr"))


PRICE_LAG_CORRELATION_SQL = "WITH" + HOURLY_PRICES_SQL + """
SELECT a.zone, count(*) AS n,
       CASE WHEN var_pop(a.price) > 0 AND var_pop(b.price) > 0 THEN corr(a.price, b.price) END AS corr
FROM hourly_prices a JOIN hourly_prices b ON a.zone = b.zone AND a.ts = b.ts + INTERVAL 24 HOUR
GROUP BY a.zone"""


# --- distribution ----------------------------------------------------------

_PCTS = (("p1", 0.01), ("p5", 0.05), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75),
         ("p95", 0.95), ("p99", 0.99))


def describe_shape(df: DataFrame, by: list[str], col: str = "price") -> DataFrame:
    """Moments, exact percentiles and bias-corrected shape statistics per group."""
    stats = df.groupBy(*by).agg(
        F.count(col).alias("n"), F.avg(col).alias("mean"), F.stddev_samp(col).alias("std"),
        F.min(col).alias("min"), F.max(col).alias("max"),
        F.percentile(col, [p for _, p in _PCTS]).alias("_q"),
        finite(F.skewness(col)).alias("_g1"), finite(F.kurtosis(col)).alias("_g2"))
    n = F.col("n").cast("double")
    out = stats.select(
        *by, "n", "mean", "std", "min", "max",
        *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(_PCTS)],
        (F.col("_q")[4] - F.col("_q")[2]).alias("iqr"),
        corrected_skewness(F.col("_g1"), n).alias("skewness"),
        corrected_kurtosis(F.col("_g2"), n).alias("kurtosis"))
    return out.withColumns({
        "skew_label": F.when(F.col("skewness") > 0.5, "right")
                       .when(F.col("skewness") < -0.5, "left").otherwise("symmetric"),
        "tail_label": F.when(F.col("kurtosis") > 1, "heavy")
                       .when(F.col("kurtosis") < -1, "light").otherwise("normal"),
    })


def price_distribution_shape(spark: SparkSession, root: str) -> DataFrame:
    return describe_shape(load_hourly_prices(spark, root), ZONE)


PRICE_DISTRIBUTION_SHAPE_SQL = "WITH" + HOURLY_PRICES_SQL + """,
s AS (SELECT zone, count(price) AS n, avg(price) AS mean, stddev_samp(price) AS std,
             min(price) AS min, max(price) AS max,
             quantile_cont(price, 0.01) AS p1, quantile_cont(price, 0.05) AS p5,
             quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50,
             quantile_cont(price, 0.75) AS p75, quantile_cont(price, 0.95) AS p95,
             quantile_cont(price, 0.99) AS p99,
             CASE WHEN count(price) > 2 THEN skewness(price) END AS skewness,
             CASE WHEN count(price) > 3 THEN kurtosis(price) END AS kurtosis
      FROM hourly_prices GROUP BY zone)
SELECT zone, n, mean, std, min, max, p1, p5, p25, p50, p75, p95, p99, p75 - p25 AS iqr,
       skewness, kurtosis,
       CASE WHEN skewness > 0.5 THEN 'right' WHEN skewness < -0.5 THEN 'left' ELSE 'symmetric' END AS skew_label,
       CASE WHEN kurtosis > 1 THEN 'heavy' WHEN kurtosis < -1 THEN 'light' ELSE 'normal' END AS tail_label
FROM s"""


def price_iqr_outliers(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Counts outside the interquartile fences per zone; no rows are removed."""
    prices = load_hourly_prices(spark, root)
    q = prices.groupBy("zone").agg(F.percentile("price", [0.25, 0.75]).alias("_q"))
    fences = q.select("zone", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")).withColumns({
        "lower_fence": F.col("q1") - k * (F.col("q3") - F.col("q1")),
        "upper_fence": F.col("q3") + k * (F.col("q3") - F.col("q1"))})
    counts = prices.join(fences, "zone").groupBy("zone", "q1", "q3", "lower_fence", "upper_fence").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("price") < F.col("lower_fence")).alias("n_below"),
        F.count_if(F.col("price") > F.col("upper_fence")).alias("n_above"))
    return counts.select(
        "zone", "n", "q1", "q3", "lower_fence", "upper_fence", "n_below", "n_above",
        (F.col("n_below") + F.col("n_above")).alias("n_outliers"),
        (100.0 * (F.col("n_below") + F.col("n_above")) / F.col("n")).alias("pct_outliers"))


PRICE_IQR_OUTLIERS_SQL = "WITH" + HOURLY_PRICES_SQL + """,
f AS (SELECT zone, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
      FROM hourly_prices GROUP BY zone)
SELECT p.zone, count(*) AS n, f.q1, f.q3, f.q1 - 1.5 * (f.q3 - f.q1) AS lower_fence,
       f.q3 + 1.5 * (f.q3 - f.q1) AS upper_fence,
       count(*) FILTER (WHERE price < f.q1 - 1.5 * (f.q3 - f.q1)) AS n_below,
       count(*) FILTER (WHERE price > f.q3 + 1.5 * (f.q3 - f.q1)) AS n_above,
       n_below + n_above AS n_outliers, 100.0 * (n_below + n_above) / count(*) AS pct_outliers
FROM hourly_prices p JOIN f USING (zone) GROUP BY p.zone, f.q1, f.q3"""


def price_band(col: str = "price"):
    """Band name of a price, right-closed."""
    c = F.col(col)
    expr = None
    for name, upper in PRICE_BANDS:
        if upper is None:
            expr = expr.otherwise(F.lit(name))
        else:
            expr = (F.when(c <= upper, F.lit(name)) if expr is None
                    else expr.when(c <= upper, F.lit(name)))
    return expr


def price_regime_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hours per zone in each of six right-closed price bands, empty bands included."""
    prices = load_hourly_prices(spark, root).withColumn("band", price_band())
    counts = prices.groupBy("zone").agg(
        F.count("*").alias("_total"),
        *[F.count_if(F.col("band") == name).alias(f"_n{i}") for i, (name, _) in enumerate(PRICE_BANDS)])
    bands = F.array(*[F.struct(F.lit(name).alias("band"), F.lit(i + 1).alias("band_order"),
                               F.col(f"_n{i}").alias("n_hours"))
                      for i, (name, _) in enumerate(PRICE_BANDS)])
    out = counts.select("zone", "_total", F.inline(bands))
    return out.select("zone", "band", "band_order", "n_hours",
                      (F.col("n_hours") / F.col("_total")).alias("share"))


PRICE_REGIME_COUNTS_SQL = "WITH" + HOURLY_PRICES_SQL + """,
bands(band, band_order, lo, hi) AS (VALUES ('Negative', 1, -1e308, 0.0), ('Low', 2, 0.0, 30.0),
  ('Normal', 3, 30.0, 60.0), ('Elevated', 4, 60.0, 100.0), ('High', 5, 100.0, 150.0),
  ('Spike', 6, 150.0, 1e308)),
z AS (SELECT zone, count(*) AS total FROM hourly_prices GROUP BY zone),
c AS (SELECT z.zone, b.band, b.band_order, z.total,
             (SELECT count(*) FROM hourly_prices p WHERE p.zone = z.zone
                AND (p.price > b.lo OR b.band_order = 1) AND (p.price <= b.hi OR b.band_order = 6)) AS n_hours
      FROM z, bands b)
SELECT zone, band, band_order, n_hours, n_hours / total AS share FROM c"""


def price_extreme_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of hours above the 95th percentile and at or below zero, per zone."""
    prices = load_hourly_prices(spark, root)
    p95 = prices.groupBy("zone").agg(F.percentile("price", 0.95).alias("p95"))
    out = prices.join(p95, "zone").groupBy("zone", "p95").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("price") > F.col("p95")).alias("n_above_p95"),
        F.count_if(F.col("price") <= 0).alias("n_nonpositive"))
    return out.select("zone", "n", "p95", "n_above_p95",
                      (F.col("n_above_p95") / F.col("n")).alias("share_above_p95"),
                      "n_nonpositive", (F.col("n_nonpositive") / F.col("n")).alias("share_nonpositive"))


PRICE_EXTREME_SHARE_SQL = "WITH" + HOURLY_PRICES_SQL + """,
q AS (SELECT zone, quantile_cont(price, 0.95) AS p95 FROM hourly_prices GROUP BY zone)
SELECT zone, count(*) AS n, q.p95, count(*) FILTER (WHERE price > q.p95) AS n_above_p95,
       n_above_p95 / count(*) AS share_above_p95,
       count(*) FILTER (WHERE price <= 0) AS n_nonpositive, n_nonpositive / count(*) AS share_nonpositive
FROM hourly_prices JOIN q USING (zone) GROUP BY zone, q.p95"""


def histogram(df: DataFrame, by: list[str], col: str, bins: int = 80) -> DataFrame:
    """Equal-width counts and densities per group, empty bins included.

    The maximum falls in the last bin; a constant group has one bin with NULL
    density.
    """
    rng = df.groupBy(*by).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"),
                              F.count(col).alias("_n"))
    rng = rng.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    binned = df.join(rng, by).withColumn(
        "bin", F.when(F.col("_w") == 0, 1).otherwise(
            F.least(F.floor((F.col(col) - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(bins))))
    counts = binned.groupBy(*by, "bin").agg(F.count("*").alias("n_hours"))
    spine = rng.select(*by, "_lo", "_w", "_n", F.explode(
        F.when(F.col("_w") == 0, F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"))
    out = spine.join(counts, [*by, "bin"], "left")
    return out.select(
        *by, "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce("n_hours", F.lit(0)).cast("long").alias("n_hours"),
        F.when(F.col("_w") > 0, F.coalesce("n_hours", F.lit(0)) / (F.col("_n") * F.col("_w"))).alias("density"))


def price_histogram(spark: SparkSession, root: str, bins: int = 80) -> DataFrame:
    return histogram(load_hourly_prices(spark, root), ZONE, "price", bins)


PRICE_HISTOGRAM_SQL = "WITH" + HOURLY_PRICES_SQL + """,
r AS (SELECT zone, min(price) AS lo, max(price) AS hi, count(*) AS n, (max(price) - min(price)) / 80 AS w
      FROM hourly_prices GROUP BY zone),
b AS (SELECT p.zone, CASE WHEN r.w = 0 THEN 1 ELSE least(CAST(floor((p.price - r.lo) / r.w) AS INTEGER) + 1, 80) END AS bin
      FROM hourly_prices p JOIN r USING (zone)),
c AS (SELECT zone, bin, count(*) AS n_hours FROM b GROUP BY zone, bin),
s AS (SELECT zone, lo, w, n, unnest(CASE WHEN w = 0 THEN [1] ELSE generate_series(1, 80) END) AS bin FROM r)
SELECT s.zone, CAST(s.bin AS INTEGER) AS bin, s.lo + (s.bin - 1) * s.w AS lower, s.lo + s.bin * s.w AS upper,
       coalesce(c.n_hours, 0) AS n_hours,
       CASE WHEN s.w > 0 THEN coalesce(c.n_hours, 0) / (s.n * s.w) END AS density
FROM s LEFT JOIN c ON s.zone = c.zone AND s.bin = c.bin"""


def kernel_density(df: DataFrame, by: list[str], col: str, points: int = 200) -> DataFrame:
    """Gaussian KDE on an even grid with bandwidth s n^(-1/5).

    Every value contributes to every grid point; contributions are summed
    per (group, point) with partial aggregation, so a large group is spread
    over all tasks instead of one.
    """
    stats = (df.groupBy(*by).agg(F.count(col).alias("_n"), F.stddev_samp(col).alias("_s"),
                                 F.min(col).alias("_lo"), F.max(col).alias("_hi"))
             .where((F.col("_n") >= 2) & (F.col("_s") > 0))
             .withColumn("bandwidth", F.col("_s") * F.pow(F.col("_n"), -0.2)))
    per_value = df.join(stats, by).select(
        *by, col, "_n", "_lo", "_hi", "bandwidth",
        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("j"))
    x = F.col("_lo") + (F.col("j") - 1) * (F.col("_hi") - F.col("_lo")) / (points - 1)
    u = (x - F.col(col)) / F.col("bandwidth")
    contrib = F.exp(-0.5 * u * u) / math.sqrt(2 * math.pi)
    sums = per_value.groupBy(*by, "j", "_n", "_lo", "_hi", "bandwidth").agg(F.sum(contrib).alias("_k"))
    return sums.select(
        *by, F.col("j").cast("int").alias("j"),
        (F.col("_lo") + (F.col("j") - 1) * (F.col("_hi") - F.col("_lo")) / (points - 1)).alias("x"),
        (F.col("_k") / (F.col("_n") * F.col("bandwidth"))).alias("density"), "bandwidth")


def price_kernel_density(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    return kernel_density(load_hourly_prices(spark, root), ZONE, "price", points)


PRICE_KERNEL_DENSITY_SQL = "WITH" + HOURLY_PRICES_SQL + """,
s AS (SELECT zone, count(*) AS n, stddev_samp(price) AS sd, min(price) AS lo, max(price) AS hi,
             stddev_samp(price) * pow(count(*), -0.2) AS h
      FROM hourly_prices GROUP BY zone HAVING count(*) >= 2 AND stddev_samp(price) > 0),
g AS (SELECT zone, n, h, CAST(j AS INTEGER) AS j, lo + (j - 1) * (hi - lo) / 199 AS x
      FROM s, range(1, 201) t(j))
SELECT g.zone, g.j, g.x,
       sum(exp(-0.5 * ((g.x - p.price) / g.h) ^ 2) / sqrt(2 * pi())) / (g.n * g.h) AS density,
       g.h AS bandwidth
FROM g JOIN hourly_prices p USING (zone) GROUP BY g.zone, g.j, g.x, g.n, g.h"""


def zone_price_quantiles_approx(spark: SparkSession, root: str,
                                probs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                                accuracy: int = 10000) -> DataFrame:
    """Percentiles from a mergeable quantile sketch: rank error at most n / accuracy."""
    prices = load_hourly_prices(spark, root)
    agg = prices.groupBy("zone").agg(F.count("*").alias("n"),
                                     F.percentile_approx("price", list(probs), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in probs]).alias("q"), F.col("_v").alias("value"))
    return agg.select("zone", "n", F.inline(pairs)).select("zone", "q", "n", "value")


# --- selections ------------------------------------------------------------

def latest_hours(spark: SparkSession, root: str, n: int = 168) -> DataFrame:
    """The ``n`` most recent hourly prices per zone (a per-zone top-n)."""
    prices = load_hourly_prices(spark, root)
    w = Window.partitionBy("zone").orderBy(F.col("ts").desc())
    return prices.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


LATEST_HOURS_SQL = "WITH" + HOURLY_PRICES_SQL + """
SELECT zone, ts, price FROM hourly_prices
QUALIFY row_number() OVER (PARTITION BY zone ORDER BY ts DESC) <= 168"""


def stride_sample(spark: SparkSession, root: str, target: int = 5000) -> DataFrame:
    """Every max(1, n div target)-th row per zone, starting with the first."""
    pos = _positions(load_hourly_prices(spark, root))
    step = F.greatest(F.lit(1), F.floor(F.col("n") / target))
    return (pos.where((F.col("position") - 1) % step == 0)
            .select("zone", "ts", F.col("position").cast("long").alias("position"), "price"))


STRIDE_SAMPLE_SQL = "WITH" + HOURLY_PRICES_SQL + """,
p AS (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY ts) AS position,
             count(*) OVER (PARTITION BY zone) AS n FROM hourly_prices)
SELECT zone, ts, position, price FROM p WHERE (position - 1) % greatest(1, n // 5000) = 0"""


def seeded_sample(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """min(n, hours) rows per zone ranked by a hash of the seed and the row key.

    The rank depends only on (seed, zone, ts), so the same seed and data give
    the same rows for any partitioning; the per-zone top-n is limited within
    each task before the shuffle.
    """
    prices = load_hourly_prices(spark, root)
    w = Window.partitionBy("zone").orderBy(F.xxhash64(F.lit(seed), "zone", "ts"), "ts")
    return prices.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


# --- splits ----------------------------------------------------------------

def chronological_split(spark: SparkSession, root: str, train: float = 0.8,
                        validation: float = 0.1) -> DataFrame:
    """train / validation / test labels by time order per zone."""
    pos = _positions(load_hourly_prices(spark, root))
    n_train = F.floor(F.col("n") * train)
    n_val = F.floor(n_train * validation)
    split = (F.when(F.col("position") > n_train, "test")
             .when(F.col("position") > n_train - n_val, "validation").otherwise("train"))
    return pos.select("zone", "ts", split.alias("split"), F.col("position").cast("long").alias("position"))


CHRONOLOGICAL_SPLIT_SQL = "WITH" + HOURLY_PRICES_SQL + """,
p AS (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY ts) AS position,
             count(*) OVER (PARTITION BY zone) AS n FROM hourly_prices)
SELECT zone, ts,
       CASE WHEN position > floor(0.8 * n) THEN 'test'
            WHEN position > floor(0.8 * n) - floor(floor(0.8 * n) * 0.1) THEN 'validation'
            ELSE 'train' END AS split, position
FROM p"""


def fold_assignments(positioned: DataFrame, k: int) -> DataFrame:
    """Test fold (1..k) of each row under expanding-window folds, NULL for training-only rows.

    Expects 1-based ``position`` and ``n``; fold i tests m = n div (k+1) rows
    starting at 0-based position n - (k - i + 1) m.
    """
    m = F.floor(F.col("n") / (k + 1))
    p0 = F.col("position") - 1
    fold = F.when((m > 0) & (p0 >= F.col("n") - k * m),
                  F.lit(k) - F.floor((F.col("n") - 1 - p0) / m))
    return positioned.withColumn("fold", fold.cast("int"))


def expanding_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per zone and fold: training size, test size and time bounds."""
    pos = _positions(load_hourly_prices(spark, root)).withColumn("_prev", F.lag("ts").over(by_time()))
    folds = fold_assignments(pos, k).where(F.col("fold").isNotNull())
    return folds.groupBy("zone", "fold").agg(
        (F.min("position") - 1).cast("long").alias("train_rows"),
        F.count("*").alias("test_rows"),
        F.min_by("_prev", "position").alias("train_end"),
        F.min("ts").alias("test_start"), F.max("ts").alias("test_end"))


EXPANDING_FOLDS_SQL = "WITH" + HOURLY_PRICES_SQL + """,
p AS (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY ts) - 1 AS p0,
             count(*) OVER (PARTITION BY zone) AS n,
             lag(ts) OVER (PARTITION BY zone ORDER BY ts) AS prev FROM hourly_prices),
f AS (SELECT p.*, CAST(i AS INTEGER) AS fold, n // 6 AS m FROM p, range(1, 6) t(i)
      WHERE n // 6 > 0 AND p0 >= n - (5 - i + 1) * (n // 6) AND p0 < n - (5 - i) * (n // 6))
SELECT zone, fold, min(p0) AS train_rows, count(*) AS test_rows, arg_min(prev, p0) AS train_end,
       min(ts) AS test_start, max(ts) AS test_end
FROM f GROUP BY zone, fold"""


def monthly_origin_table(prices: DataFrame, min_train: int = 1000, min_test: int = 100,
                         train_share: float = 0.8) -> DataFrame:
    """(zone, origin, train_rows, test_rows) from monthly counts and running sums.

    The test span starts at row floor(0.8 n) + 1; origins are month starts at
    or after it and at least 30 days before the last row.
    """
    pos = _positions(prices)
    span = pos.groupBy("zone").agg(F.max("ts").alias("span_end"), F.min("ts").alias("first_ts"))
    start = pos.where(F.col("position") == F.floor(F.col("n") * train_share) + 1) \
               .select("zone", F.col("ts").alias("span_start"))
    span = span.join(start, "zone")
    monthly = prices.groupBy("zone", F.date_trunc("month", "ts").alias("month")).agg(
        F.count("*").alias("in_month"))
    months = span.select("zone", "span_start", "span_end", F.explode(F.sequence(
        F.date_trunc("month", "first_ts"), F.date_trunc("month", "span_end"),
        F.expr("INTERVAL 1 MONTH"))).alias("month"))
    counted = months.join(monthly, ["zone", "month"], "left").fillna(0, ["in_month"])
    running = Window.partitionBy("zone").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.withColumn("train_rows", F.coalesce(F.sum("in_month").over(running), F.lit(0)))
    origins = counted.where((F.col("month") >= F.col("span_start"))
                            & (F.timestamp_add("DAY", F.lit(30), "month") <= F.col("span_end")))
    return origins.select("zone", F.col("month").alias("origin"),
                          F.col("train_rows").cast("long").alias("train_rows"),
                          F.col("in_month").cast("long").alias("test_rows")) \
        .where((F.col("train_rows") >= min_train) & (F.col("test_rows") >= min_test))


def monthly_origins(spark: SparkSession, root: str, min_train: int = 1000,
                    min_test: int = 100) -> DataFrame:
    return monthly_origin_table(load_hourly_prices(spark, root), min_train, min_test)


MONTHLY_ORIGINS_SQL = "WITH" + HOURLY_PRICES_SQL + """,
p AS (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY ts) AS position,
             count(*) OVER (PARTITION BY zone) AS n FROM hourly_prices),
s AS (SELECT zone, max(ts) FILTER (WHERE position = floor(0.8 * n) + 1) AS span_start, max(ts) AS span_end
      FROM p GROUP BY zone),
o AS (SELECT zone, unnest(generate_series(date_trunc('month', span_start), span_end, INTERVAL 1 MONTH)) AS origin,
             span_start, span_end FROM s),
c AS (SELECT o.zone, o.origin,
             (SELECT count(*) FROM hourly_prices h WHERE h.zone = o.zone AND h.ts < o.origin) AS train_rows,
             (SELECT count(*) FROM hourly_prices h WHERE h.zone = o.zone AND h.ts >= o.origin
                AND h.ts < o.origin + INTERVAL 1 MONTH) AS test_rows
      FROM o WHERE o.origin >= o.span_start AND o.origin + INTERVAL 30 DAY <= o.span_end)
SELECT zone, CAST(origin AS TIMESTAMP) AS origin, train_rows, test_rows FROM c
WHERE train_rows >= 1000 AND test_rows >= 100"""


def standardize(df: DataFrame, keys: list[str], col: str, fit_mask: str) -> DataFrame:
    """z-scores from the mean and population std of rows where ``fit_mask`` holds.

    A constant training column divides by 1.
    """
    fit = df.where(F.col(fit_mask)).groupBy(*keys).agg(
        F.avg(col).alias("mean"), F.stddev_pop(col).alias("_sd"))
    fit = fit.select(*keys, "mean", F.when(F.col("_sd") > 0, F.col("_sd")).otherwise(1.0).alias("scale"))
    out = df.join(fit, keys, "left")
    return out.withColumn("z", (F.col(col) - F.col("mean")) / F.col("scale"))


def standardize_features(spark: SparkSession, root: str, train: float = 0.8) -> DataFrame:
    """Prices standardised with training-row statistics, with mean and scale for the inverse."""
    pos = _positions(load_hourly_prices(spark, root)).withColumn(
        "_train", F.col("position") <= F.floor(F.col("n") * train))
    return standardize(pos, ZONE, "price", "_train").select("zone", "ts", "price", "z", "mean", "scale")


STANDARDIZE_FEATURES_SQL = "WITH" + HOURLY_PRICES_SQL + """,
p AS (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY ts) AS position,
             count(*) OVER (PARTITION BY zone) AS n FROM hourly_prices),
f AS (SELECT zone, avg(price) AS mean,
             CASE WHEN stddev_pop(price) > 0 THEN stddev_pop(price) ELSE 1.0 END AS scale
      FROM p WHERE position <= floor(0.8 * n) GROUP BY zone)
SELECT p.zone, p.ts, p.price, (p.price - f.mean) / f.scale AS z, f.mean, f.scale
FROM p JOIN f USING (zone)"""


# --- features --------------------------------------------------------------

def calendar_columns(ts: str = "ts") -> dict:
    h = F.hour(ts)
    mo = F.month(ts)
    two_pi = 2 * math.pi
    return {
        "hour_sin": F.sin(two_pi * h / 24), "hour_cos": F.cos(two_pi * h / 24),
        "month_sin": F.sin(two_pi * mo / 12), "month_cos": F.cos(two_pi * mo / 12),
        "is_weekend": F.when(F.dayofweek(ts).isin(1, 7), 1).otherwise(0),
    }


def with_holiday_flag(df: DataFrame, holidays: DataFrame, ts: str = "ts") -> DataFrame:
    """is_holiday = 1 when the date of ``ts`` is a listed holiday (duplicates count once)."""
    dates = holidays.withColumn("_hol", F.lit(1))
    out = df.withColumn("_date", F.to_date(ts)).join(
        dates.withColumnRenamed("date", "_date"), "_date", "left")
    return out.withColumn("is_holiday", F.coalesce("_hol", F.lit(0))).drop("_date", "_hol")


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    prices = load_hourly_prices(spark, root).withColumns(calendar_columns())
    out = with_holiday_flag(prices, holiday_dates(read_table(spark, root, "holiday_calendar")))
    return out.select("zone", "ts", "hour_sin", "hour_cos", "month_sin", "month_cos",
                      "is_weekend", "is_holiday")


CALENDAR_FEATURES_SQL = "WITH" + HOURLY_PRICES_SQL + """
SELECT zone, ts, sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
       sin(2 * pi() * month(ts) / 12) AS month_sin, cos(2 * pi() * month(ts) / 12) AS month_cos,
       CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN CAST(ts AS DATE) IN (SELECT holiday_date FROM holiday_calendar) THEN 1 ELSE 0 END AS is_holiday
FROM hourly_prices"""


def lag_rolling_features(prices: DataFrame, lags=(24, 168), size: int = 24, gap: int = 1) -> DataFrame:
    """Lags by rows and a trailing rolling mean/std on a complete hourly grid."""
    grid = fill_hourly_grid(prices, ZONE)
    out = grid.withColumns({f"price_lag_{n}": F.lag("price", n).over(by_time()) for n in lags})
    return rolling_mean_std(out, "price", ZONE, size=size, gap=gap)


def price_lag_rolling_features(spark: SparkSession, root: str) -> DataFrame:
    return lag_rolling_features(load_hourly_prices(spark, root)).select(
        "zone", "ts", "price", "price_lag_24", "price_lag_168", "roll_mean_24", "roll_std_24")


PRICE_LAG_ROLLING_FEATURES_SQL = "WITH" + HOURLY_PRICES_SQL + """,
g AS (SELECT zone, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
      FROM hourly_prices GROUP BY zone),
f AS (SELECT g.zone, g.ts, p.price FROM g LEFT JOIN hourly_prices p USING (zone, ts))
SELECT zone, ts, price,
       lag(price, 24) OVER w AS price_lag_24, lag(price, 168) OVER w AS price_lag_168,
       CASE WHEN count(price) OVER r = 24 THEN avg(price) OVER r END AS roll_mean_24,
       CASE WHEN count(price) OVER r = 24 THEN stddev_samp(price) OVER r END AS roll_std_24
FROM f
WINDOW w AS (PARTITION BY zone ORDER BY ts),
       r AS (PARTITION BY zone ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)"""


def sequence_windows(prices: DataFrame, size: int = 168) -> DataFrame:
    """Each price paired with the ``size`` prices before it (oldest first)."""
    frame = by_time().rowsBetween(-size, -1)
    out = prices.withColumn("window", F.collect_list("price").over(frame))
    return out.where(F.size("window") == size).select("zone", "ts", "window",
                                                      F.col("price").alias("target"))


def price_sequence_windows(spark: SparkSession, root: str, size: int = 168) -> DataFrame:
    return sequence_windows(load_hourly_prices(spark, root), size)


PRICE_SEQUENCE_WINDOWS_SQL = "WITH" + HOURLY_PRICES_SQL + """,
w AS (SELECT zone, ts, price,
             list(price) OVER (PARTITION BY zone ORDER BY ts ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS "window"
      FROM hourly_prices)
SELECT zone, ts, "window", price AS target FROM w WHERE len("window") = 168"""


def patches(window_col: str = "window", length: int = 24, stride: int = 12, count: int = 13):
    return F.transform(F.sequence(F.lit(0), F.lit(count - 1)),
                       lambda j: F.slice(F.col(window_col), j * stride + 1, length))


def price_sequence_patches(spark: SparkSession, root: str) -> DataFrame:
    windows = sequence_windows(load_hourly_prices(spark, root))
    return windows.select("zone", "ts", patches().alias("patches"), "target")


PRICE_SEQUENCE_PATCHES_SQL = "WITH" + HOURLY_PRICES_SQL + """,
w AS (SELECT zone, ts, price,
             list(price) OVER (PARTITION BY zone ORDER BY ts ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS win
      FROM hourly_prices)
SELECT zone, ts, [win[12 * j + 1: 12 * j + 24] FOR j IN range(13)] AS patches, price AS target
FROM w WHERE len(win) = 168"""
