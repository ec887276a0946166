"""Battery dispatch and storage value backtest."""

import math
import tracemalloc

import numpy as np
import pytest

from gridlens.operators.dispatch import dispatch_days, energy_levels, settle
from gridlens.plans import storage as ST


@pytest.mark.parametrize("signal,bought,sold,earned", [
    ([10.0] * 12 + [100.0] * 12, 210.8185, 189.7367, 16825.4253),
    ([50.0] * 24, 0.0, 0.0, 0.0),
    ([-50.0] * 24, None, None, 15864.2881),
])
def test_reference_days(signal, bought, sold, earned):
    s = np.array([signal])
    c, d = dispatch_days(s, 100, 200, 0.9, 0.1)
    assert math.isclose(settle(s, c, d, 0.1)[0], earned, abs_tol=1e-3)
    if bought is not None:
        assert math.isclose(c.sum(), bought, abs_tol=1e-3) and math.isclose(d.sum(), sold, abs_tol=1e-3)


def test_schedule_is_feasible_and_beats_grid_search():
    rng = np.random.default_rng(3)
    s = rng.normal(60, 40, (20, 24))
    c, d = dispatch_days(s, 100, 200, 0.9, 0.1)
    assert np.all((c >= -1e-9) & (c <= 100 + 1e-6) & (d >= -1e-9) & (d <= 100 + 1e-6))
    assert np.all((c < 1e-9) | (d < 1e-9))
    soc = np.cumsum(c * math.sqrt(0.9) - d / math.sqrt(0.9), axis=1)
    assert soc.min() > -1e-6 and soc.max() < 200 + 1e-6
    # A coarse grid of stored-energy levels can never do better than the exact levels.
    best = settle(s, c, d, 0.1)
    grid = np.linspace(0, 200, 41)
    root = math.sqrt(0.9)
    for k in range(3):
        value = {0.0: 0.0}
        for t in range(24):
            nxt = {}
            for lvl, v in value.items():
                for g in grid:
                    delta = g - lvl
                    ch = delta / root if delta > 0 else 0.0
                    dis = -delta * root if delta < 0 else 0.0
                    if ch > 100 + 1e-9 or dis > 100 + 1e-9:
                        continue
                    val = v + s[k, t] * (dis - ch) - 0.1 * (ch + dis)
                    if val > nxt.get(g, -1e18):
                        nxt[g] = val
            value = nxt
        assert max(value.values()) <= best[k] + 1e-6


def test_levels_for_default_asset():
    assert len(energy_levels(100, 200, 0.9)) == 38


def test_backtest_summary(spark, root):
    out = ST.storage_value_backtest(spark, root).collect()
    assert out
    pf = {(r.zone, r.asset_id): r for r in out if r.strategy == ST.PERFECT_FORESIGHT}
    for r in out:
        assert r.n_days > 0
        if r.strategy != ST.PERFECT_FORESIGHT and pf[(r.zone, r.asset_id)].total_profit > 0:
            assert r.capture_share <= 1 + 1e-9


def test_perfect_foresight_dominates_daily(spark, root):
    daily = ST.load_daily(spark, root).toPandas()
    pf = daily[daily.strategy == ST.PERFECT_FORESIGHT].set_index(["zone", "asset_id", "day"])["profit"]
    other = daily[daily.strategy != ST.PERFECT_FORESIGHT]
    for r in other.itertuples():
        assert r.profit <= pf[(r.zone, r.asset_id, r.day)] + 1e-6


def test_monthly_and_cumulative_agree(spark, root):
    monthly = ST.monthly_storage_value(spark, root).toPandas()
    cum = ST.cumulative_storage_value(spark, root).toPandas()
    last = cum.sort_values("day").groupby(["zone", "asset_id", "strategy"])["cumulative_profit"].last()
    total = monthly.groupby(["zone", "asset_id", "strategy"])["profit"].sum()
    for k, v in last.items():
        assert math.isclose(v, total[k], rel_tol=1e-9, abs_tol=1e-6)


def test_schedule_hours_keep_their_laws(spark, root):
    rows = ST.storage_schedule_detail(spark, root).toPandas()
    assets = {r.asset_id: r for t in ("storage_candidates", "storage_assets") for r in spark.read.parquet(f"{root}/{t}.parquet").collect()}
    assert set(rows.asset_id) == set(assets) and not rows.duplicated(["asset_id", "strategy", "ts"]).any()
    rows["day"] = rows.ts.dt.date
    for asset_id, own in rows.groupby("asset_id"):
        a = assets[asset_id]
        assert own[["charge_mw", "discharge_mw"]].min().min() >= 0 and own[["charge_mw", "discharge_mw"]].max().max() <= a.power_mw + 1e-6
        assert (own.charge_mw * own.discharge_mw).max() == 0 and own.stored_mwh.between(0, a.energy_mwh).all()
        daily = own.groupby(["strategy", "day"])[["planned_eur", "settled_eur"]].sum().unstack("strategy")
        assert daily["planned_eur"].min().min() > -1e-6
        assert (daily["settled_eur"].sub(daily["settled_eur"]["perfect_foresight"], axis=0).max() < 1e-6).all()


def test_many_levels_need_little_memory():
    prices = np.random.default_rng(5).normal(60, 40, (366, 24))
    assert len(energy_levels(30, 200, 0.83)) > 150
    tracemalloc.start()
    charge, discharge = dispatch_days(prices, 30, 200, 0.83, 0.1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64e6 and settle(prices, charge, discharge, 0.1).min() >= 0


def test_monthly_values_come_from_stored_days(spark, root):
    plan = ST.monthly_storage_value(spark, root)._jdf.queryExecution().toString()
    assert "storage_daily_value" in plan and "FlatMapGroupsInPandas" not in plan
