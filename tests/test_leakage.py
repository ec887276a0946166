"""Leakage audit verdicts."""

from gridlens.plans import feature_table as FT
from gridlens.plans import leakage as L


def test_every_feature_of_the_table_is_audited(spark, root):
    rows = {r.feature: r for r in L.feature_leakage_audit(spark, root).collect()}
    assert set(rows) == {*FT.CORE_FEATURES, *FT.OPTIONAL_FEATURES} == {f for f, _ in L.LINEAGE}
    assert all(r.verdict != "undeclared" for r in rows.values())
    assert rows["price_lag_24"].verdict == "known" and rows["price_lag_24"].n_late == 0
    assert rows["price_roll_mean_24"].verdict == "late"
    assert rows["price_roll_mean_24"].n_late == rows["price_roll_mean_24"].n_rows
    assert rows["wind_predicted_mw"].verdict == rows["cost_load_interaction"].verdict == "late"
    assert rows["hour_sin"].verdict == "known"


def test_undeclared_feature(spark, root):
    avail = L.availability_table(spark, root)
    rows = {r.feature: r for r in L.leakage_audit(avail, ["price_lag_24", "mystery_feature"]).collect()}
    assert rows["mystery_feature"].verdict == "undeclared"
