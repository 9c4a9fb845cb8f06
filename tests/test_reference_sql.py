"""Each job against its reference SQL run by DuckDB over the same tables.

The ``odd`` tables hold nulls, NaN, repeated rows and repeated keys; sf0.1 is
large enough for the exact-quantile sketch brackets to be used.
"""

import os

import pytest

from compare import duck, same_rows
from tablewright.plans import customers, flowers, homes, profiles, properties, reference_sql, sales

JOBS = {
    "acquire_properties": properties.acquire_properties,
    "acquired_property_features": properties.acquired_property_features,
    "property_features": properties.property_features,
    "county_indicators": properties.county_indicators,
    "filter_sentinel": properties.filter_sentinel,
    "filter_land_uses": properties.filter_land_uses,
    "join_inner": properties.join_inner,
    "sort_rows": properties.sort_rows,
    "ingest_parcel_sales": sales.ingest_parcel_sales,
    "latest_per_key": sales.latest_per_key,
    "group_max": sales.group_max,
    "sales_per_parcel_counts": sales.sales_per_parcel_counts,
    "repeated_sale_rows": sales.repeated_sale_rows,
    "unmatched_sales": sales.unmatched_sales,
    "parcel_sale_history": sales.parcel_sale_history,
    "code_usage": properties.code_usage,
    "estimate_error_report": homes.estimate_error_report,
    "head_rows": sales.head_rows,
    "table_shape": profiles.table_shape,
    "table_info": profiles.table_info,
    "describe": profiles.describe,
    "summarize": profiles.summarize,
    "value_counts": profiles.value_counts,
    "binned_counts": profiles.binned_counts,
    "profile_value_counts": profiles.profile_value_counts,
    "histogram": profiles.histogram,
    "feature_histograms": profiles.feature_histograms,
    "nulls_by_column": profiles.nulls_by_column,
    "null_columns_above": profiles.null_columns_above,
    "nulls_by_row": profiles.nulls_by_row,
    "nulls_by_county": profiles.nulls_by_county,
    "quantiles": profiles.quantiles,
    "iqr_bounds": profiles.iqr_bounds,
    "boxplot_stats": profiles.boxplot_stats,
    "county_value_quantiles": profiles.county_value_quantiles,
    "describe_by_landuse": profiles.describe_by_landuse,
    "remove_outliers": profiles.remove_outliers,
    "detect_outliers": profiles.detect_outliers,
    "drop_sparse_rows": profiles.drop_sparse_rows,
    "impute_mode": profiles.impute_mode,
    "impute_median": profiles.impute_median,
    "impute_mean": profiles.impute_mean,
    "impute_constant": profiles.impute_constant,
    "split_three_way": customers.split_three_way_query,
    "min_max_scale": customers.min_max_scale,
    "group_mean": customers.group_mean,
    "scatter_density": customers.scatter_density,
    "kmeans_predict": customers.kmeans_predict,
    "kmeans_inertia": customers.kmeans_inertia,
    "standard_scale": flowers.standard_scale,
    "inverse_scale": flowers.inverse_scale,
    "measurement_features": flowers.measurement_features,
    "pairwise_regression": flowers.pairwise_regression,
}

QUANTILE_JOBS = ("describe", "quantiles", "iqr_bounds", "boxplot_stats", "county_value_quantiles", "remove_outliers")


def check(spark, tables_dir, name, con):
    sdf = JOBS[name](spark, tables_dir)
    rel = con.execute(reference_sql.load(name))
    assert sdf.columns == [c[0] for c in rel.description]
    problem = same_rows(sdf.collect(), rel.fetchall(), ordered=(name == "sort_rows"))
    assert problem is None, problem


@pytest.mark.parametrize("name", QUANTILE_JOBS)
def test_quantile_jobs_at_larger_scale(spark, data_root, name):
    tables_dir = os.path.join(data_root, "sf0.1")
    check(spark, tables_dir, name, duck(tables_dir))
