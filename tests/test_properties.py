"""Property-based checks: exact quantiles against NumPy, bin counts against
the non-missing count, and results independent of partitioning."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewright.operators import profiling
from tablewright.operators.quantiles import exact_quantiles

values = st.lists(
    st.one_of(st.none(), st.just(float("nan")), st.integers(-50, 50).map(float),
              st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False)),
    min_size=1, max_size=60,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, vals, parts):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, x double").repartition(parts)


@SETTINGS
@given(vals=values, parts=st.integers(1, 5), accuracy=st.sampled_from([4, 50, 10_000]))
def test_exact_quantiles_match_numpy(spark, vals, parts, accuracy):
    clean = [v for v in vals if v is not None and not math.isnan(v)]
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {r["p"]: r["value"] for r in exact_quantiles(frame(spark, vals, parts), ["x"], probs, accuracy=accuracy)
           .collect()}
    if not clean:
        assert got == {}
        return
    want = np.quantile(np.array(clean), probs, method="linear")
    for p, w in zip(probs, want):
        assert math.isclose(got[p], w, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(vals=values, parts=st.integers(1, 5))
def test_bins_count_every_value_once(spark, vals, parts):
    df = frame(spark, vals, parts)
    n = sum(1 for v in vals if v is not None and not math.isnan(v))
    left = profiling.histogram(df, ["x"]).collect()
    right = profiling.binned_counts(df, "x").collect()
    assert sum(r["n"] for r in left) == n and sum(r["n"] for r in right) == n
    assert len(left) == (10 if n else 0) and len(right) == (10 if n else 0)


def test_grouped_quantiles_with_a_hot_group(spark):
    # Made-up values: group 0 holds nine rows in ten, with repeated values.
    rows = [(i, 0 if i % 10 else 1 + i % 3, float((i * 7919) % 501)) for i in range(6000)]
    df = spark.createDataFrame(rows, "id long, g long, x double").repartition(4)
    got = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75], by=["g"], accuracy=200).collect()
    for r in got:
        vals = np.array([x for _, g, x in rows if g == r["g"]])
        assert r["n"] == len(vals)
        assert math.isclose(r["value"], float(np.quantile(vals, r["p"], method="linear")), rel_tol=1e-12)
    assert len(got) == 4 * 3
