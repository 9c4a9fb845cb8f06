"""Shopper jobs: split, encode, scale, and segment with k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.features import label_with_prefix
from tablewright.operators import kmeans, profiling, relational
from tablewright.operators.preprocessing import fit_min_max, fit_one_hot, fit_standard, split_three_way
from tablewright.sources.tables import read_table

SCALED_COLUMNS = ("age", "annual_income", "spending_score")
SEGMENT_FEATURES = ("age", "spending_score")
# Four segment centres (age, spending score) used to assign shoppers without a fit.
GIVEN_CENTRES = ((25.0, 20.0), (25.0, 80.0), (45.0, 50.0), (55.0, 20.0))
CLUSTER_COLUMNS = ("customer_id", "age", "spending_score", "age_scaled", "spending_score_scaled", "cluster")
SEED = 42


def shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mall_customers")


def split_three_way_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shopper labelled train, validate or test in exact 56/24/20 sizes (seed 123)."""
    return split_three_way(shoppers(spark, tables_dir), key=["customer_id"], seed=123)


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 0/1 column per sorted gender value after the first, named after the value."""
    df = shoppers(spark, tables_dir)
    return fit_one_hot(df, ["gender"]).transform(df)


def min_max_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """age, annual_income and spending_score scaled to the whole table's range."""
    df = shoppers(spark, tables_dir)
    return fit_min_max(df, SCALED_COLUMNS).transform(df)


def prepare_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split 56/24/20, then gender indicators and min-max scaling fitted on train
    and applied to every row; one frame with a ``split`` column."""
    df = split_three_way(shoppers(spark, tables_dir), key=["customer_id"], seed=123)
    train = df.filter(F.col("split") == "train")
    encoded = fit_one_hot(train, ["gender"]).transform(df)
    return fit_min_max(train, SCALED_COLUMNS).transform(encoded)


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) shoppers drawn without replacement, repeatable for the seed."""
    return relational.sample_rows(shoppers(spark, tables_dir), n, seed, ["customer_id"])


def group_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean age, income and spending score per exact gender value."""
    return profiling.group_mean(shoppers(spark, tables_dir), "gender", SCALED_COLUMNS)


def scatter_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per gender on a ten-by-ten age by spending-score grid."""
    return profiling.scatter_density(
        shoppers(spark, tables_dir), "age", "spending_score", "gender", 10, names=("age_bin", "score_bin")
    )


def given_model() -> kmeans.KMeansModel:
    return kmeans.KMeansModel(SEGMENT_FEATURES, GIVEN_CENTRES)


def kmeans_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest of four given centres and the distance to it, per shopper."""
    df = shoppers(spark, tables_dir)
    return given_model().predict(df, "cluster", "distance").select("customer_id", "cluster", "distance")


def kmeans_inertia(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed squared distance of shoppers to the nearest given centre."""
    return kmeans.inertia(shoppers(spark, tables_dir), given_model())


def kmeans_lloyd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lloyd steps from the four given centres until no shopper changes segment."""
    model = kmeans.lloyd_from(shoppers(spark, tables_dir), SEGMENT_FEATURES, GIVEN_CENTRES)
    rows = [(i, float(c[0]), float(c[1]), int(model.sizes[i]), float(model.inertia))
            for i, c in enumerate(model.centers)]
    return spark.createDataFrame(rows, "cluster int, age double, spending_score double, n bigint, inertia double")


def fit_segments(df: DataFrame, features=SEGMENT_FEATURES, k: int = 4, **kw) -> kmeans.KMeansModel:
    return kmeans.fit_kmeans(df, features, k, seed=SEED, **kw)


def kmeans_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four segments on raw age and spending score: centres and sizes."""
    model = fit_segments(shoppers(spark, tables_dir))
    rows = [(i, float(c[0]), float(c[1]), int(model.sizes[i])) for i, c in enumerate(model.centers)]
    return spark.createDataFrame(rows, "cluster int, age double, spending_score double, n bigint")


def kmeans_elbow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best inertia for k = 2 to 11 on raw age and spending score."""
    return kmeans.elbow(shoppers(spark, tables_dir), SEGMENT_FEATURES, range(2, 12), seed=SEED)


def segment_sizes_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every k of the raw elbow sweep (2 to 11): each cluster's size and
    centre, so a k can be chosen by balance as well as by inertia."""
    models = kmeans.fit_kmeans_many(shoppers(spark, tables_dir), SEGMENT_FEATURES, range(2, 12), seed=SEED)
    rows = [(k, i, int(m.sizes[i]), float(c[0]), float(c[1]), float(m.inertia))
            for k, m in sorted(models.items()) for i, c in enumerate(m.centers)]
    return spark.createDataFrame(
        rows, "k int, cluster int, n bigint, age double, spending_score double, inertia double"
    )


def scaled_shoppers(df: DataFrame):
    """z-scores of age and spending score as ``<c>_scaled``, and the fitted scaler."""
    scaler = fit_standard(df, SEGMENT_FEATURES)
    return scaler.transform(df, suffix="_scaled"), scaler


def create_cluster_parts(df: DataFrame, k: int = 4):
    """Scale, fit k clusters on the z-scores and label every row ``cluster_<i>``.

    Returns the labelled rows, the scaler, the model, and the centres in
    original units (``cluster, age, spending_score``).
    """
    scaled, scaler = scaled_shoppers(df)
    feats = [f"{c}_scaled" for c in SEGMENT_FEATURES]
    model = kmeans.fit_kmeans(scaled, feats, k, seed=SEED)
    labelled = scaled.withColumn("cluster", label_with_prefix(model.cluster_expr(), "cluster_"))
    centres = [
        (i, *[float(c[j]) * scaler.scales[f] + scaler.means[f] for j, f in enumerate(SEGMENT_FEATURES)])
        for i, c in enumerate(model.centers)
    ]
    return labelled, scaler, model, centres


def create_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shopper with scaled age and spending score and its cluster label."""
    labelled, _, _, _ = create_cluster_parts(shoppers(spark, tables_dir))
    return labelled.select(*CLUSTER_COLUMNS)


def cluster_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster and non-empty age-by-score cell: count, beside the cluster's centre."""
    df = shoppers(spark, tables_dir)
    scaled, scaler = scaled_shoppers(df)
    feats = [f"{c}_scaled" for c in SEGMENT_FEATURES]
    model = kmeans.fit_kmeans(scaled, feats, 4, seed=SEED)
    withc = scaled.withColumn("cluster", model.cluster_expr())
    cells = profiling.scatter_density(withc, "age", "spending_score", "cluster", 10, names=("age_bin", "score_bin"))
    centres = spark.createDataFrame(
        [(i, float(c[0]) * scaler.scales["age"] + scaler.means["age"],
          float(c[1]) * scaler.scales["spending_score"] + scaler.means["spending_score"])
         for i, c in enumerate(model.centers)],
        "cluster int, centre_age double, centre_score double",
    )
    return cells.join(F.broadcast(centres), "cluster").select(
        "cluster", "age_bin", "score_bin", "n", "centre_age", "centre_score"
    )


def raw_and_scaled_fits(df: DataFrame, k: int = 4):
    """k-means on raw and on z-scored age and spending score, fitted in the same
    passes. Returns (rows with the scaled columns, raw model, scaled model)."""
    scaled, _ = scaled_shoppers(df)
    feats = [f"{c}_scaled" for c in SEGMENT_FEATURES]
    fits = kmeans.fit_specs(
        scaled,
        [kmeans.FitSpec("raw", SEGMENT_FEATURES, (k,)), kmeans.FitSpec("scaled", tuple(feats), (k,))],
        seed=SEED,
    )
    return scaled, fits[("raw", k)], fits[("scaled", k)]


def cluster_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of raw-feature cluster against z-score cluster per shopper."""
    scaled, raw, zmodel = raw_and_scaled_fits(shoppers(spark, tables_dir))
    both = scaled.select(raw.cluster_expr().alias("cluster"), zmodel.cluster_expr().alias("cluster_scaled"))
    return both.groupBy("cluster", "cluster_scaled").agg(F.count(F.lit(1)).alias("n"))


def segment_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four segments on raw and on scaled age and spending score, with each
    segment's size and mean age, income and spending score in original units."""
    scaled, raw, zmodel = raw_and_scaled_fits(shoppers(spark, tables_dir))
    labelled = scaled.select(
        "age", "annual_income", "spending_score",
        raw.cluster_expr().alias("raw"), zmodel.cluster_expr().alias("scaled"),
    )
    long = labelled.selectExpr(
        "age", "annual_income", "spending_score",
        "inline(array(struct('raw' AS scaling, raw AS segment), struct('scaled' AS scaling, scaled AS segment)))",
    )
    means = long.groupBy("scaling", "segment").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("age").alias("age"), F.avg("annual_income").alias("annual_income"),
        F.avg("spending_score").alias("spending_score"),
    )
    w = Window.partitionBy("scaling").orderBy("age", "spending_score", "segment")
    return means.withColumn("cluster", (F.row_number().over(w) - 1).cast("int")).select(
        "scaling", "cluster", "n", "age", "annual_income", "spending_score"
    )


def create_cluster_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The labelled shoppers with what is needed to label new ones: the centres in
    original units and the fitted scaler."""
    labelled, scaler, model, centres = create_cluster_parts(shoppers(spark, tables_dir))
    fitted = [(c, float(scaler.means[c]), float(scaler.scales[c])) for c in SEGMENT_FEATURES]
    return {
        "shoppers": labelled.select(*CLUSTER_COLUMNS),
        "centres": spark.createDataFrame(centres, "cluster int, age double, spending_score double"),
        "scaler": spark.createDataFrame(fitted, "column_name string, mean double, deviation double"),
    }


def segment_customer_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The segment profiles with the elbow sweep that shows whether four is a good number."""
    return {"segments": segment_customers(spark, tables_dir), "elbow": kmeans_elbow(spark, tables_dir)}
