"""Dataset inventory and missing-value profile."""

import os

import duckdb
import pandas as pd

from gridlens.plans import datasets as DS
from gridlens.sources.tables import INPUT_TABLES, table_path


def test_manifest(spark, root):
    rows = {r.dataset: r for r in DS.dataset_manifest(spark, root).collect()}
    assert set(rows) == set(INPUT_TABLES)
    for name in INPUT_TABLES:
        path = table_path(root, name)
        n = duckdb.sql(f"SELECT count(*) FROM read_parquet('{path}')").fetchall()[0][0]
        assert rows[name].present and rows[name].n_rows == n
        assert rows[name].bytes == os.path.getsize(path)


def test_manifest_marks_missing(spark, root):
    rows = {r.dataset: r for r in DS.manifest(spark, root, ("sites", "no_such_table")).collect()}
    assert rows["no_such_table"].present is False and rows["no_such_table"].n_rows is None


def test_missing_profile_matches_pandas(spark, root):
    got = {(r.dataset, r.column_name): r for r in DS.source_missing_profile(spark, root).collect()}
    for name in INPUT_TABLES:
        pdf = pd.read_parquet(table_path(root, name))
        for col in pdf.columns:
            r = got[(name, col)]
            # pandas isna covers both null and NaN.
            assert r.n_rows == len(pdf) and r.n_missing == int(pdf[col].isna().sum())
