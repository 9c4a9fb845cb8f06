"""Exact quantiles of columns with very many distinct values, walked in small parts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.operators import quantiles
from tablewright.operators.quantiles import exact_quantiles

PROBS = (0.0, 0.25, 0.5, 0.999, 1.0)


@pytest.fixture
def walked(monkeypatch):
    """Rows of the largest window partition of each call."""
    monkeypatch.setattr(quantiles, "WALKED_VALUES", 200)
    monkeypatch.setattr(quantiles, "SLICES", 20)
    narrow, frames = quantiles._narrow, []

    def watched(inside, keys):
        frames.append((narrow(inside, keys), keys))
        return frames[-1][0]

    monkeypatch.setattr(quantiles, "_narrow", watched)
    return lambda: frames[-1][0].groupBy(*frames[-1][1]).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("rows", [5_000, 50_000])
def test_no_partition_grows_with_the_table(spark, walked, rows):
    df = spark.range(rows).select((F.pow(F.lit(1.0003), F.pmod(F.col("id") * 7919, F.lit(rows)) % 20000) + F.col("id") * 1e-7).alias("x"))
    values = np.array([r.x for r in df.collect()])
    found = {r.p: r.value for r in exact_quantiles(df, ["x"], PROBS, accuracy=20).collect()}
    assert found == {p: pytest.approx(np.quantile(values, p), rel=1e-12) for p in PROBS}
    assert walked() <= 250


def test_groups_ties_and_gaps(spark, walked):
    rng = random.Random(1)
    rows = [(rng.choice("aab"), rng.choice([0.0, 1.0, rng.random(), rng.gauss(0, 1e6), None, float("nan")])) for _ in range(6000)]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, x double"), ["x"], PROBS, by=["g"], accuracy=20).collect()
    for r in found:
        values = [x for g, x in rows if g == r.g and x is not None and x == x]
        assert r.value == pytest.approx(np.quantile(values, r.p), rel=1e-12)
    assert len(found) == 2 * len(PROBS)
