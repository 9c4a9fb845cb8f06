"""Plan checks: the jobs stay in JVM expressions (no Python UDF evaluation)
and never run a window without a partition key over input-sized data."""

import contextlib
import io
import os
import re

import pytest

from tablewright.plans import customers, flowers, profiles, properties, sales

JOBS = {
    "acquire_properties": properties.acquire_properties,
    "acquired_property_features": properties.acquired_property_features,
    "latest_per_key": sales.latest_per_key,
    "unmatched_sales": sales.unmatched_sales,
    "describe": profiles.describe,
    "histogram": profiles.histogram,
    "county_value_quantiles": profiles.county_value_quantiles,
    "impute_mode": profiles.impute_mode,
    "split_three_way": customers.split_three_way_query,
    "scatter_density": customers.scatter_density,
    "pairwise_regression": flowers.pairwise_regression,
}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


# Jobs whose plans hold a window; each must be partitioned by a key.
WINDOWED = {"describe", "county_value_quantiles", "split_three_way"}


def window_partitions(text: str) -> list[str]:
    """The partition-key list of every Window node in a formatted plan."""
    args = re.findall(r"\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)", text)
    return [a.split("], [")[1] if "], [" in a else "" for a in args]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_python_udf_and_keyed_windows(spark, data_root, name):
    text = plan_text(JOBS[name](spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    parts = window_partitions(text)
    if name in WINDOWED:
        assert parts
    for keys in parts:
        assert keys.strip("[] "), f"window without a partition key in {name}"


def test_filters_reach_the_parquet_scan(spark, data_root):
    text = plan_text(properties.filter_land_uses(spark, os.path.join(data_root, "sf0.001")))
    assert re.search(r"PushedFilters: \[.*propertylandusetypeid", text)
    text = plan_text(properties.acquire_properties(spark, os.path.join(data_root, "sf0.001")))
    assert re.search(r"PushedFilters: \[.*latitude", text)
