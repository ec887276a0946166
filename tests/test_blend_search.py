"""The chosen blend equals that of trying every pair and weight."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from gridlens.plans.blend_search import price_model_blend_search


def test_same_choice_as_trying_all(spark, root):
    table = spark.read.parquet(f"{root}/heldout_predictions.parquet").toPandas()
    table = table.sort_values(["run_at", "forecast_eur_mwhe"], na_position="first")
    forecasts = table.groupby(["zone", "split", "delivery_start", "model"])["forecast_eur_mwhe"].agg(lambda x: x.iloc[-1]).unstack("model")
    actual = table.groupby(["zone", "split", "delivery_start"])["actual_eur_mwhe"].max()
    found = {r.zone: r for r in price_model_blend_search(spark, root).collect()}
    assert found
    for zone, row in found.items():
        own = forecasts.loc[zone]
        models = [m for m in own if own[m].notna().groupby("split").any().all()]
        own = own[models].assign(y=actual.loc[zone]).dropna()
        parts = {split: own.loc[split] for split in ("validation", "test")}

        def errors(split, a, b, alpha):
            return parts[split]["y"] - alpha * parts[split][a] - (1 - alpha) * parts[split][b]

        rmse, a, b, alpha = min((round(float(np.sqrt(np.mean(errors("validation", a, b, i / 100) ** 2))), 6), a, b, i / 100)
                                for a, b in combinations(sorted(models), 2) for i in range(101))
        assert (row.model_a, row.model_b, row.alpha) == (a, b, alpha) and abs(row.validation_rmse - rmse) < 1e-5
        test = errors("test", a, b, alpha)
        assert (row.n_validation, row.n_test) == (len(parts["validation"]), len(test))
        assert np.allclose((row.test_rmse, row.test_mae), (np.sqrt(np.mean(test ** 2)), np.mean(np.abs(test))))
        assert np.isclose(row.test_r2, 1 - np.sum(test ** 2) / np.sum((parts["test"]["y"] - parts["test"]["y"].mean()) ** 2))
