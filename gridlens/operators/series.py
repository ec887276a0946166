"""Window operators over keyed time series.

Every operator partitions by the series keys and orders by time, so one
series is processed by one task while different series spread over the
cluster. Series here are bounded by their time span (hourly rows over years),
not by data volume; wide tables are reduced to keyed series before these run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SERIES_ROWS = 1 << 17  # of a task that sorts whole series


def series_tasks(df: DataFrame, rows: int = SERIES_ROWS) -> int:
    """Partitions for whole series of a stored table: more of them the more rows it has, so that the memory of a task does not grow with it."""
    return max(df.sparkSession.sparkContext.defaultParallelism, df.count() // rows + 1)


def spread_series(df: DataFrame, keys: Sequence[str], rows: int = SERIES_ROWS) -> DataFrame:
    """Shuffle a stored table by series, into ``series_tasks`` partitions.

    Aggregates and windows per series that follow need no other shuffle.
    """
    return df.repartition(series_tasks(df, rows), *keys)


def _w(keys: Sequence[str], ts: str, descending: bool = False):
    order = F.col(ts).desc() if descending else F.col(ts).asc()
    return Window.partitionBy(*keys).orderBy(order)


def hourly_spine(bounds: DataFrame, keys: Sequence[str], start: str = "start",
                 end: str = "end", ts: str = "ts") -> DataFrame:
    """Every whole hour from ``start`` to ``end`` per key.

    Built in two levels (days, then hours within a day) so that no single row
    explodes into a very long sequence.
    """
    days = bounds.select(
        *keys, start, end,
        F.explode(F.sequence(F.date_trunc("day", F.col(start)),
                             F.date_trunc("day", F.col(end)),
                             F.expr("INTERVAL 1 DAY"))).alias("_day"))
    hours = days.select(
        *keys, start, end,
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h"), "_day")
    out = hours.select(*keys, F.timestamp_add("HOUR", F.col("_h"), F.col("_day")).alias(ts),
                       start, end)
    return out.where((F.col(ts) >= F.col(start)) & (F.col(ts) <= F.col(end))).select(*keys, ts)


def fill_hourly_grid(df: DataFrame, keys: Sequence[str], ts: str = "ts") -> DataFrame:
    """Left-join ``df`` onto a complete hourly grid from each key's first to last row."""
    bounds = df.groupBy(*keys).agg(F.min(ts).alias("start"), F.max(ts).alias("end"))
    spine = hourly_spine(bounds, keys, ts=ts)
    return spine.join(df, list(keys) + [ts], "left")


def with_position(df: DataFrame, keys: Sequence[str], ts: str = "ts",
                  name: str = "position") -> DataFrame:
    """1-based row position in time order within each key."""
    return df.withColumn(name, F.row_number().over(_w(keys, ts)))


def lag_rows(col: str, n: int, keys: Sequence[str], ts: str = "ts") -> Column:
    """The value ``n`` rows earlier in the same series."""
    return F.lag(col, n).over(_w(keys, ts))


def rolling_mean_std(df: DataFrame, col: str, keys: Sequence[str], ts: str = "ts",
                     size: int = 24, gap: int = 1, prefix: str = "roll") -> DataFrame:
    """Mean and sample std over rows t-(size+gap-1) .. t-gap, null unless all present."""
    frame = _w(keys, ts).rowsBetween(-(size + gap - 1), -gap)
    full = F.count(col).over(frame) == size
    return df.withColumns({
        f"{prefix}_mean_{size}": F.when(full, F.avg(col).over(frame)),
        f"{prefix}_std_{size}": F.when(full, F.stddev_samp(col).over(frame)),
    })


def forward_fill(df: DataFrame, cols: Sequence[str], keys: Sequence[str],
                 ts: str = "ts") -> DataFrame:
    """Carry the last non-null value forward without limit; leading nulls stay."""
    frame = _w(keys, ts).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(frame) for c in cols})


def interpolate_linear(df: DataFrame, cols: Sequence[str], keys: Sequence[str],
                       ts: str = "ts", limit: int | None = None) -> DataFrame:
    """Fill nulls linearly in row position, at most ``limit`` per gap.

    Interior gaps are filled on the slope of the whole gap; leading nulls
    stay; trailing nulls repeat the last value (up to ``limit``). The next
    valid value comes from a descending running frame, so every frame is
    evaluated incrementally.
    """
    pos = "_pos"
    out = df.withColumn(pos, F.row_number().over(_w(keys, ts)))
    fwd = _w(keys, ts).rowsBetween(Window.unboundedPreceding, 0)
    bwd = _w(keys, ts, descending=True).rowsBetween(Window.unboundedPreceding, 0)
    # All ascending frames in one projection and all descending ones in another: two sorts in total.
    asc, desc = {}, {}
    for c in cols:
        asc[f"_pv_{c}"] = F.last(c, ignorenulls=True).over(fwd)
        asc[f"_pp_{c}"] = F.last(F.when(F.col(c).isNotNull(), F.col(pos)), ignorenulls=True).over(fwd)
        desc[f"_nv_{c}"] = F.last(c, ignorenulls=True).over(bwd)
        desc[f"_np_{c}"] = F.last(F.when(F.col(c).isNotNull(), F.col(pos)), ignorenulls=True).over(bwd)
    out = out.withColumns(asc).withColumns(desc)
    fills = {}
    for c in cols:
        pv, pp, nv, np_ = (F.col(f"_pv_{c}"), F.col(f"_pp_{c}"), F.col(f"_nv_{c}"), F.col(f"_np_{c}"))
        since = F.col(pos) - pp
        interp = F.when(np_.isNull(), pv).otherwise(pv + (nv - pv) * since / (np_ - pp))
        ok = pp.isNotNull() if limit is None else (pp.isNotNull() & (since <= limit))
        fills[c] = F.when(F.col(c).isNotNull(), F.col(c)).when(ok, interp)
    helpers = [f"_{k}_{c}" for c in cols for k in ("pv", "pp", "nv", "np")]
    return out.withColumns(fills).drop(pos, *helpers)


def longest_run(df: DataFrame, flag: str, keys: Sequence[str], ts: str = "ts",
                name: str = "longest_run") -> DataFrame:
    """Longest streak of consecutive true rows per key (0 when there is none)."""
    frame = _w(keys, ts).rowsBetween(Window.unboundedPreceding, 0)
    breaks = df.withColumn("_brk", F.sum(F.when(F.col(flag), 0).otherwise(1)).over(frame))
    runs = (breaks.groupBy(*keys, "_brk")
            .agg(F.count_if(F.col(flag)).alias("_len")))
    return runs.groupBy(*keys).agg(F.coalesce(F.max("_len"), F.lit(0)).cast("long").alias(name))
