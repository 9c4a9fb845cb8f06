"""Approximate profiles stay within their stated errors of the exact values."""

import os

import numpy as np
import pytest

from tablewright.plans import profiles


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def parcels(spark, tables_dir):
    return profiles.parcels_table(spark, tables_dir).toPandas()


def assert_rank(column, p, value):
    values = np.sort(column.dropna().to_numpy(float))
    low, high = np.searchsorted(values, value), np.searchsorted(values, value, "right") - 1
    assert low <= high, "not a value of the column"
    assert low / (len(values) - 1) - 0.001 <= p <= high / (len(values) - 1) + 0.001


def test_quantiles_keep_their_rank(spark, tables_dir, parcels):
    rows = profiles.approx_quantiles_report(spark, tables_dir).collect()
    assert len(rows) == 21
    for r in rows:
        assert_rank(parcels[r.column_name], r.p, r.value)


def test_description_has_exact_moments(spark, tables_dir, parcels):
    for r in profiles.approx_describe(spark, tables_dir).collect():
        column = parcels[r.column_name].dropna()
        assert (r["count"], r.min, r.max) == (len(column), column.min(), column.max())
        assert np.isclose(r.mean, column.mean(), rtol=1e-9) and np.isclose(r.std, column.std(), rtol=1e-9)
        for p, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert_rank(column, p, value)


def test_fences_follow_from_their_quartiles(spark, tables_dir, parcels):
    for r in profiles.approx_iqr_bounds(spark, tables_dir).collect():
        assert_rank(parcels[r.column_name], 0.25, r.q1)
        assert_rank(parcels[r.column_name], 0.75, r.q3)
        assert (r.lower_bound, r.upper_bound) == (r.q1 - 1.5 * (r.q3 - r.q1), r.q3 + 1.5 * (r.q3 - r.q1))


def test_distinct_counts_are_close(spark, tables_dir, parcels):
    rows = profiles.approx_distinct_counts(spark, tables_dir).collect()
    errors = np.array([abs(r.distinct_estimate - n) / max(n, 1) for r in rows for n in [parcels[r.column_name].nunique()]])
    assert len(errors) == len(parcels.columns) and errors.max() <= 0.1 and (errors <= 0.05).mean() >= 0.95


def test_column_without_values_has_fences(spark):
    from tablewright.operators.cleaning import iqr_bounds
    from tablewright.operators.profiling import boxplot_stats

    rows = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    assert {r.column_name: r.median for r in iqr_bounds(rows, ["a", "b"]).collect()} == {"a": 2.0, "b": None}
    assert {r.column_name: r.n_outliers for r in boxplot_stats(rows, ["a", "b"]).collect()} == {"a": 0, "b": 0}


def test_tables_are_stacked_by_name(spark):
    from tablewright.operators.relational import union_all

    first, second = spark.createDataFrame([(1, 2)], "a long, b long"), spark.createDataFrame([(3,), (3,)], "a long")
    assert sorted(map(tuple, union_all(first, second).collect()), key=str) == [(1, 2), (3, None), (3, None)]
