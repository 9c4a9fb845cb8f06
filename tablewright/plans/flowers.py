"""Flower-measurement jobs: features, scaling, regressions and clusters
compared with the known species."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators import kmeans, profiling, relational
from tablewright.operators.preprocessing import fit_standard
from tablewright.sources.tables import read_table

MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
# Headers of the survey's own files, which hold dots, and the names used here.
SURVEY_HEADERS = {
    "Sepal.Length": "sepal_length",
    "Sepal.Width": "sepal_width",
    "Petal.Length": "petal_length",
    "Petal.Width": "petal_width",
}
SEED = 42


def blooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "blooms")


def rename_columns(survey: DataFrame) -> DataFrame:
    """A survey file's rows with plain names for its measurements."""
    return relational.rename_columns(survey, SURVEY_HEADERS)


def with_areas(df: DataFrame) -> DataFrame:
    """Add sepal_area and petal_area, each length times width."""
    return df.withColumns({
        "sepal_area": F.col("sepal_length") * F.col("sepal_width"),
        "petal_area": F.col("petal_length") * F.col("petal_width"),
    })


def measurement_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measurements with sepal and petal areas added."""
    df = blooms(spark, tables_dir)
    return with_areas(df).select("obs_id", *MEASUREMENTS, "species", "sepal_area", "petal_area")


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-scores of the four measurements (population deviation)."""
    df = blooms(spark, tables_dir)
    return fit_standard(df, MEASUREMENTS).transform(df).select("obs_id", "species", *MEASUREMENTS)


def inverse_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised measurements returned to centimetres with the fitted scaler."""
    df = blooms(spark, tables_dir)
    scaler = fit_standard(df, MEASUREMENTS)
    z = scaler.transform(df).select("obs_id", "species", *MEASUREMENTS)
    return scaler.inverse(z).select("obs_id", "species", *MEASUREMENTS)


def pairwise_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line, r2 and n for every pair of measurements."""
    return profiling.pairwise_regression(blooms(spark, tables_dir), MEASUREMENTS)


def bloom_elbow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best inertia for k = 2 to 11 on the raw measurements."""
    return kmeans.elbow(blooms(spark, tables_dir), MEASUREMENTS, range(2, 12), seed=SEED)


def scaled_fit(df: DataFrame, features, k: int = 3):
    """z-score ``features``, fit k clusters on them; returns (scaled rows, model)."""
    scaler = fit_standard(df, features)
    scaled = scaler.transform(df, suffix="_z")
    model = kmeans.fit_kmeans(scaled, [f"{c}_z" for c in features], k, seed=SEED)
    return scaled, model


def cluster_vs_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each species spreads over three clusters of scaled sepal and petal widths."""
    scaled, model = scaled_fit(blooms(spark, tables_dir), ("sepal_width", "petal_width"))
    counts = scaled.select("species", model.cluster_expr().alias("cluster")).groupBy("species", "cluster").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("species")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


def cluster_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species against cluster for two k = 3 models fitted in the same passes:
    scaled widths, and scaled areas with sepal width."""
    df = with_areas(blooms(spark, tables_dir))
    families = {"widths": ("sepal_width", "petal_width"), "areas": ("sepal_area", "petal_area", "sepal_width")}
    needed = sorted({c for feats in families.values() for c in feats})
    scaled = fit_standard(df, needed).transform(df, suffix="_z")
    fits = kmeans.fit_specs(
        scaled,
        [kmeans.FitSpec(name, tuple(f"{c}_z" for c in feats), (3,)) for name, feats in families.items()],
        seed=SEED,
    )
    labelled = scaled.select(
        "species", *[fits[(name, 3)].cluster_expr().alias(name) for name in families]
    )
    long = labelled.selectExpr(
        "species",
        "inline(array(" + ", ".join(f"struct('{name}' AS model, {name} AS cluster)" for name in families) + "))",
    )
    return long.groupBy("model", "species", "cluster").agg(F.count(F.lit(1)).alias("n"))
