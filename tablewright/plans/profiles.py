"""Profiles of the parcel records and of derived features.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import cleaning, profiling
from tablewright.operators.quantiles import approx_quantiles
from tablewright.plans.properties import MEDIAN_FILL, MODE_FILL, OUTLIER_COLUMNS, add_features, parcels_table
from tablewright.sources.tables import read_table


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the parcel records."""
    return profiling.table_shape(parcels_table(spark, tables_dir))


def table_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, position, type and non-missing count of every parcel column."""
    return profiling.table_info(parcels_table(spark, tables_dir))


def describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per numeric column."""
    return profiling.describe(parcels_table(spark, tables_dir))


def approx_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe with exact moments and bounded-error quartiles (one pass)."""
    return profiling.describe(parcels_table(spark, tables_dir), exact=False)


def summarize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per parcel column, text columns included."""
    return profiling.summarize(parcels_table(spark, tables_dir))


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each exact zoning description, most frequent first."""
    return profiling.value_counts(parcels_table(spark, tables_dir), "propertyzoningdesc")


def binned_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assessed total value in ten right-closed equal-width bins."""
    return profiling.binned_counts(parcels_table(spark, tables_dir), "taxvaluedollarcnt")


def profile_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value counts of every parcel column: frequencies or right-closed bins."""
    return profiling.profile_value_counts(parcels_table(spark, tables_dir))


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten left-closed bins for every numeric parcel column."""
    return profiling.histogram(parcels_table(spark, tables_dir))


def nulls_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing count and share (0 to 1) per parcel column."""
    return profiling.nulls_by_column(parcels_table(spark, tables_dir))


def null_columns_above(spark: SparkSession, tables_dir: str, threshold: int = 0) -> DataFrame:
    """Parcel columns with more than ``threshold`` missing values."""
    return profiling.null_columns_above(parcels_table(spark, tables_dir), threshold)


def nulls_by_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many parcel records miss each number of columns."""
    return profiling.nulls_by_row(parcels_table(spark, tables_dir))


def nulls_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing count and share of every parcel column per county (null county too)."""
    return profiling.nulls_by_group(parcels_table(spark, tables_dir), "fips")


def quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles of floor area, bedrooms and bathrooms."""
    return profiling.quantiles(parcels_table(spark, tables_dir), OUTLIER_COLUMNS)


def approx_quantiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded-error percentiles of assessed value, floor area and lot size."""
    return approx_quantiles(
        parcels_table(spark, tables_dir),
        ["taxvaluedollarcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet"],
        [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99],
    )


def county_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county, exact quartiles of assessed total value."""
    parcels = parcels_table(spark, tables_dir).filter(F.col("fips").isNotNull())
    q = profiling.group_quantiles(parcels, "fips", "taxvaluedollarcnt")
    counties = parcels.select("fips").distinct()
    return counties.join(q, "fips", "left").select(
        "fips", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "q1", "median", "q3"
    )


def describe_by_landuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floor-area describe per land-use code, with the code's description."""
    parcels = parcels_table(spark, tables_dir).filter(F.col("propertylandusetypeid").isNotNull())
    codes = parcels.select("propertylandusetypeid").distinct()
    stats = profiling.describe(
        parcels, ["calculatedfinishedsquarefeet"], by=["propertylandusetypeid"]
    ).drop("column_name")
    lookup = read_table(spark, tables_dir, "propertylandusetype")
    out = codes.join(stats, "propertylandusetypeid", "left").join(lookup, "propertylandusetypeid", "left")
    return out.select(
        "propertylandusetypeid", "propertylandusedesc",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min", "p25", "p50", "p75", "max",
    )


def boxplot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of floor area, bedrooms and bathrooms."""
    return profiling.boxplot_stats(parcels_table(spark, tables_dir), OUTLIER_COLUMNS, 1.5)


def iqr_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and exact 1.5-IQR fences of floor area, bedrooms and bathrooms."""
    return cleaning.iqr_bounds(parcels_table(spark, tables_dir), OUTLIER_COLUMNS, 1.5)


def approx_iqr_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1.5-IQR fences from bounded-error quartiles."""
    q = approx_quantiles(parcels_table(spark, tables_dir), list(OUTLIER_COLUMNS), [0.25, 0.5, 0.75])
    w = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n) for p, n in [(0.25, "q1"), (0.5, "median"),
                                                                             (0.75, "q3")]]
    )
    iqr = F.col("q3") - F.col("q1")
    return w.select("column_name", "q1", "median", "q3", (F.col("q1") - 1.5 * iqr).alias("lower_bound"),
                    (F.col("q3") + 1.5 * iqr).alias("upper_bound"))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-missing values per parcel column."""
    return profiling.distinct_counts(parcels_table(spark, tables_dir))


FEATURE_COLUMNS = ("age", "taxrate", "acres", "bath_bed_ratio")


def feature_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin histograms of the derived features age, taxrate, acres and bath_bed_ratio."""
    feats = add_features(parcels_table(spark, tables_dir)).select(*FEATURE_COLUMNS)
    return profiling.histogram(feats, list(FEATURE_COLUMNS))


def remove_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels left after sequential 1.5-IQR removal on floor area, bedrooms, bathrooms."""
    return cleaning.remove_outliers(parcels_table(spark, tables_dir), OUTLIER_COLUMNS, 1.5)


def detect_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels outside a 1.5-IQR fence, once per offending column."""
    return cleaning.detect_outliers(parcels_table(spark, tables_dir), OUTLIER_COLUMNS, 1.5)


def drop_sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels without the columns whose non-missing count is under half the rows."""
    return cleaning.drop_sparse_columns(parcels_table(spark, tables_dir), 0.5)


def drop_sparse_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels holding at least half of their columns."""
    return cleaning.drop_sparse_rows(parcels_table(spark, tables_dir), 0.5)


def handle_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse columns then sparse rows dropped at 0.5."""
    return cleaning.handle_missing(parcels_table(spark, tables_dir), 0.5, 0.5)


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six count and region columns filled with their most frequent value."""
    return cleaning.impute(parcels_table(spark, tables_dir), "most_frequent", MODE_FILL)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six area and value columns filled with their exact median."""
    return cleaning.impute(parcels_table(spark, tables_dir), "median", MEDIAN_FILL)


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six area and value columns filled with their mean."""
    return cleaning.impute(parcels_table(spark, tables_dir), "mean", MEDIAN_FILL)


def impute_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing unit counts to 0, missing zoning and land-use text to ``missing_value``."""
    parcels = parcels_table(spark, tables_dir)
    out = cleaning.impute(parcels, "constant", ["unitcnt"])
    return cleaning.impute(out, "constant", ["propertyzoningdesc", "propertycountylandusecode"])
