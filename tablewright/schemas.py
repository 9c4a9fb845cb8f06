"""Declared schemas of the tables the library reads.

Every source is read with its declared schema: a missing column or a column of
another type fails the read instead of silently turning into nulls.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

L, D, S = LongType(), DoubleType(), StringType()


def _schema(*fields: tuple[str, object], required: tuple[str, ...] = ()) -> StructType:
    return StructType([StructField(name, dtype, name not in required) for name, dtype in fields])


# County property records, one row per parcel, in stored column order.
PARCEL_COLUMNS: tuple[tuple[str, object], ...] = (
    ("parcelid", L),
    ("id", L),
    ("airconditioningtypeid", L),
    ("architecturalstyletypeid", L),
    ("bathroomcnt", D),
    ("bedroomcnt", D),
    ("buildingclasstypeid", L),
    ("buildingqualitytypeid", L),
    ("calculatedbathnbr", D),
    ("calculatedfinishedsquarefeet", D),
    ("finishedsquarefeet12", D),
    ("fips", L),
    ("fullbathcnt", D),
    ("heatingorsystemtypeid", L),
    ("latitude", D),
    ("longitude", D),
    ("lotsizesquarefeet", D),
    ("propertycountylandusecode", S),
    ("propertylandusetypeid", L),
    ("propertyzoningdesc", S),
    ("censustractandblock", D),
    ("regionidcity", D),
    ("regionidcounty", D),
    ("regionidzip", D),
    ("roomcnt", D),
    ("storytypeid", L),
    ("typeconstructiontypeid", L),
    ("unitcnt", L),
    ("yearbuilt", D),
    ("structuretaxvaluedollarcnt", D),
    ("taxvaluedollarcnt", D),
    ("assessmentyear", D),
    ("landtaxvaluedollarcnt", D),
    ("taxamount", D),
)

PARCELS = _schema(*PARCEL_COLUMNS, required=("parcelid", "id"))

PARCEL_SALES = _schema(
    ("id", L), ("parcelid", L), ("logerror", D), ("transactiondate", DateType()),
    required=("id", "parcelid"),
)

# The seven code lookups joined onto parcel records, in join order: table name,
# code column, description column.
LOOKUPS: tuple[tuple[str, str, str], ...] = (
    ("airconditioningtype", "airconditioningtypeid", "airconditioningdesc"),
    ("architecturalstyletype", "architecturalstyletypeid", "architecturalstyledesc"),
    ("buildingclasstype", "buildingclasstypeid", "buildingclassdesc"),
    ("heatingorsystemtype", "heatingorsystemtypeid", "heatingorsystemdesc"),
    ("propertylandusetype", "propertylandusetypeid", "propertylandusedesc"),
    ("storytype", "storytypeid", "storydesc"),
    ("typeconstructiontype", "typeconstructiontypeid", "typeconstructiondesc"),
)

MALL_CUSTOMERS = _schema(
    ("customer_id", L), ("gender", S), ("age", L), ("annual_income", L), ("spending_score", L),
    required=("customer_id",),
)

BLOOMS = _schema(
    ("obs_id", L), ("sepal_length", D), ("sepal_width", D), ("petal_length", D),
    ("petal_width", D), ("species", S),
    required=("obs_id",),
)

TABLES: dict[str, StructType] = {
    "parcels": PARCELS,
    "parcel_sales": PARCEL_SALES,
    "mall_customers": MALL_CUSTOMERS,
    "blooms": BLOOMS,
    **{name: _schema((code, L), (desc, S), required=(code,)) for name, code, desc in LOOKUPS},
}
