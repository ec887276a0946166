"""Price profile, split and feature queries against their DuckDB statements."""

import pytest

from gridlens.plans import prices as P

from .conftest import compare_with_sql

CASES = [
    (P.persistence_skill, P.PERSISTENCE_SKILL_SQL),
    (P.price_lag_correlation, P.PRICE_LAG_CORRELATION_SQL),
    (P.price_distribution_shape, P.PRICE_DISTRIBUTION_SHAPE_SQL),
    (P.price_iqr_outliers, P.PRICE_IQR_OUTLIERS_SQL),
    (P.price_regime_counts, P.PRICE_REGIME_COUNTS_SQL),
    (P.price_extreme_share, P.PRICE_EXTREME_SHARE_SQL),
    (P.price_histogram, P.PRICE_HISTOGRAM_SQL),
    (P.price_kernel_density, P.PRICE_KERNEL_DENSITY_SQL),
    (P.latest_hours, P.LATEST_HOURS_SQL),
    (P.stride_sample, P.STRIDE_SAMPLE_SQL),
    (P.chronological_split, P.CHRONOLOGICAL_SPLIT_SQL),
    (P.expanding_folds, P.EXPANDING_FOLDS_SQL),
    (P.monthly_origins, P.MONTHLY_ORIGINS_SQL),
    (P.standardize_features, P.STANDARDIZE_FEATURES_SQL),
    (P.calendar_features, P.CALENDAR_FEATURES_SQL),
    (P.price_lag_rolling_features, P.PRICE_LAG_ROLLING_FEATURES_SQL),
    (P.price_sequence_windows, P.PRICE_SEQUENCE_WINDOWS_SQL),
    (P.price_sequence_patches, P.PRICE_SEQUENCE_PATCHES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, query, sql):
    compare_with_sql(spark, root, query, sql)
