"""Property-record jobs: acquisition, preparation, features and the notebook flow.

Inputs are the parcel records, the sales feed and seven code lookups read from
one folder of Parquet tables (see ``tablewright.schemas``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.features import COUNTY_BY_FIPS, county, property_feature_columns
from tablewright.operators import cleaning, relational
from tablewright.operators.preprocessing import fit_one_hot, split_three_way
from tablewright.schemas import LOOKUPS, PARCEL_COLUMNS
from tablewright.session import stage
from tablewright.sources.tables import read_table

# Land-use code of single-family homes.
SINGLE_FAMILY = 261
# Land-use codes of the four single-unit kinds kept by preparation.
SINGLE_UNIT_LAND_USES = (261, 263, 264, 275)
# Columns cleaned of size outliers, in the order the fences are refitted.
OUTLIER_COLUMNS = ("calculatedfinishedsquarefeet", "bedroomcnt", "bathroomcnt")
# Columns dropped after the sparsity step as too incomplete to impute.
FIXED_DROP = ("heatingorsystemtypeid", "buildingqualitytypeid", "unitcnt")
# Columns filled with their most frequent value in the notebook flow.
MODE_FILL = ("calculatedbathnbr", "fullbathcnt", "regionidcity", "regionidzip", "yearbuilt", "censustractandblock")
# Columns filled with their exact median in the notebook flow.
MEDIAN_FILL = ("finishedsquarefeet12", "lotsizesquarefeet", "structuretaxvaluedollarcnt", "taxvaluedollarcnt",
               "landtaxvaluedollarcnt", "taxamount")

PARCEL_ATTRIBUTES = [name for name, _ in PARCEL_COLUMNS if name not in ("parcelid", "id")]
SALE_COLUMNS = ["id", "logerror", "transactiondate"]
DESCRIPTION_COLUMNS = [desc for _, _, desc in LOOKUPS]


def load_property_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The parcels, the sales and the seven lookups, each checked against its
    declared schema. The nine schema reads run concurrently on the driver."""
    names = ["parcels", "parcel_sales", *[t for t, _, _ in LOOKUPS]]
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        frames = list(pool.map(lambda n: read_table(spark, tables_dir, n), names))
    return dict(zip(names, frames))


def with_descriptions(df: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Left-join each code lookup on its code column, adding its description.

    Lookups are small, fixed code tables: the optimizer broadcasts them when
    their measured size is under the broadcast threshold and falls back to a
    shuffle join otherwise.
    """
    out = df
    for table, code, desc in LOOKUPS:
        lk = lookups[table].select(F.col(code).alias("_code"), F.col(desc))
        out = out.join(lk, out[code] == lk["_code"], "left").drop("_code")
    return out


def latest_sale_per_parcel(sales: DataFrame) -> DataFrame:
    """``parcelid, id, logerror, transactiondate`` of each parcel's latest sale:
    a null date counts as latest, equal dates go to the larger id."""
    return relational.latest_per_key(sales, "parcelid", "transactiondate", "id", carry=SALE_COLUMNS)


def acquire(tables: dict[str, DataFrame]) -> DataFrame:
    """Homes (land use 261) with coordinates, each with its latest sale and the
    seven code descriptions.

    The coordinate and land-use tests depend only on the parcel, so every sale
    of a parcel is kept or dropped together: the sales are first reduced to one
    per parcel (partially aggregated, immune to the hot
    parcel), then inner-joined to the filtered parcels. A sale of an unknown
    parcel would carry null coordinates, so it drops out either way.
    """
    parcels = relational.filter_present(tables["parcels"], ["latitude", "longitude"]).filter(
        F.col("propertylandusetypeid") == SINGLE_FAMILY
    )
    latest = latest_sale_per_parcel(tables["parcel_sales"])
    joined = latest.join(parcels.drop("id"), "parcelid", "inner")
    joined = with_descriptions(joined, tables)
    return joined.select("parcelid", *SALE_COLUMNS, *PARCEL_ATTRIBUTES, *DESCRIPTION_COLUMNS)


def acquire_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquired homes: one latest sale per parcel, with lookups (key parcelid)."""
    return acquire(load_property_tables(spark, tables_dir))


def add_features(df: DataFrame) -> DataFrame:
    """Add county, age, age_bin, taxrate, acres, acres_bin, sqft_bin and
    bath_bed_ratio as one projection."""
    return df.withColumns(property_feature_columns())


def property_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parcel record with the derived features added."""
    return add_features(read_table(spark, tables_dir, "parcels"))


def acquired_property_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquired homes with the derived features added."""
    return add_features(acquire_properties(spark, tables_dir))


def county_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County name and 0/1 indicators for the counties after the first in sorted order."""
    parcels = read_table(spark, tables_dir, "parcels").select("parcelid", "fips")
    named = parcels.withColumn("county", county(F.col("fips")))
    model = fit_one_hot(named, ["county"], categories={"county": sorted(COUNTY_BY_FIPS.values())})
    return model.transform(named)


def prepare(df: DataFrame) -> DataFrame:
    """Four single-unit land uses, size outliers removed (refitted column by
    column), sparse columns then rows dropped at 0.5, three fixed columns dropped."""
    out = stage(relational.filter_in(df, "propertylandusetypeid", SINGLE_UNIT_LAND_USES))
    out = cleaning.remove_outliers(out, OUTLIER_COLUMNS, 1.5)
    out = cleaning.handle_missing(out, 0.5, 0.5)
    return relational.drop_columns(out, FIXED_DROP)


def prepare_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquired homes prepared for modelling (see ``prepare``)."""
    tables = load_property_tables(spark, tables_dir)
    return prepare(acquire(tables))


def property_splits(spark: SparkSession, tables_dir: str, seed: int = 123) -> DataFrame:
    """Acquired, prepared and featured homes with a ``split`` column holding
    train, validate or test in exact 56/24/20 sizes."""
    tables = load_property_tables(spark, tables_dir)
    prepared = add_features(prepare(acquire(tables)))
    return split_three_way(prepared, key=["parcelid"], seed=seed)


SPLIT_PROFILE_FEATURES = ("age", "taxrate", "acres", "bath_bed_ratio", "calculatedfinishedsquarefeet",
                          "taxvaluedollarcnt")


def split_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split of the prepared homes: row count and mean of each derived
    feature, to check that train, validate and test look alike."""
    splits = property_splits(spark, tables_dir)
    feats = [c for c in SPLIT_PROFILE_FEATURES if c in splits.columns]
    return splits.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in feats]
    )


def wrangle(tables: dict[str, DataFrame]) -> DataFrame:
    """The notebook's property flow.

    Parcels inner-joined to their sales and to the lookups; coordinates present
    and non-zero; the per-parcel maximum of every numeric column (each column
    independently); four single-unit land uses; size outliers removed; sparse
    columns dropped at 0.5; three fixed columns dropped; mode fill of six
    columns and exact-median fill of six more, each fitted on the table.
    """
    parcels = relational.filter_not_sentinel(tables["parcels"], ["latitude", "longitude"], 0)
    # Parcel columns are the same on every matched sale row, so the maxima per
    # parcel are the parcel's own values (NaN read as missing) beside the
    # maxima of its sales. Reducing the sales first keeps the hot parcel out of
    # the join; the lookup descriptions are text and drop out of the maxima.
    sale_max = relational.group_max(tables["parcel_sales"].select("parcelid", "logerror"), "parcelid")
    per_parcel = relational.numeric_values(parcels, keep=["parcelid"]).join(
        sale_max, "parcelid", "inner"
    )
    kept = stage(relational.filter_in(per_parcel, "propertylandusetypeid", SINGLE_UNIT_LAND_USES))
    kept = cleaning.remove_outliers(kept, OUTLIER_COLUMNS, 1.5)
    kept = cleaning.drop_sparse_columns(kept, 0.5)
    kept = relational.drop_columns(kept, FIXED_DROP)
    mode_cols = [c for c in MODE_FILL if c in kept.columns]
    median_cols = [c for c in MEDIAN_FILL if c in kept.columns]
    kept = cleaning.impute(kept, "most_frequent", mode_cols)
    return cleaning.impute(kept, "median", median_cols)


def wrangle_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notebook's flow: matched sales, per-parcel maxima, four land uses,
    outliers and sparse columns removed, mode and median fills."""
    return wrangle(load_property_tables(spark, tables_dir))


def parcels_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "parcels")


def filter_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels whose coordinates are present and not the zero placeholder."""
    return relational.filter_not_sentinel(parcels_table(spark, tables_dir), ["latitude", "longitude"], 0)


def filter_land_uses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels of the four single-unit land-use codes."""
    return relational.filter_in(parcels_table(spark, tables_dir), "propertylandusetypeid", SINGLE_UNIT_LAND_USES)


def join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale row matched to its parcel record; the parcel's id is kept."""
    parcels = parcels_table(spark, tables_dir)
    sales = read_table(spark, tables_dir, "parcel_sales").select("parcelid", "logerror", "transactiondate")
    return parcels.join(sales, "parcelid", "inner").select(*parcels.columns, "logerror", "transactiondate")


def code_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many parcels use each code of the seven lookups.

    Unused codes count zero; codes that only the parcels have lack a description.
    The parcels are read once: each record gives up to seven codes, which are counted
    before they travel.
    """
    codes = relational.stack([
        read_table(spark, tables_dir, table).select(
            F.lit(table).alias("lookup"), F.col(code).alias("code"), F.col(desc).alias("description"))
        for table, code, desc in LOOKUPS
    ])
    cells = F.array(*[F.struct(F.lit(table).alias("lookup"), F.col(code).alias("code")) for table, code, _ in LOOKUPS])
    used = parcels_table(spark, tables_dir).select(F.inline(cells)).where("code is not null")
    counts = used.groupBy("lookup", "code").agg(F.count("*").alias("n"))
    return relational.attach_columns(codes.where("code is not null"), counts, ["lookup", "code"], "full_outer").select(
        "lookup", "code", "description", F.coalesce("n", F.lit(0)).alias("n"))


def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels by build year ascending, missing years last, ties by parcelid."""
    return relational.sort_rows(parcels_table(spark, tables_dir), "yearbuilt", ["parcelid"])
