"""Derived property and measurement features as column expressions.

Every feature is a pure projection, so a whole feature set compiles into one
whole-stage-codegen span next to the scan. A missing input (null or NaN) or a
zero divisor gives null rather than infinity, NaN or an ANSI error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.bins import cut

# County names by FIPS code.
COUNTY_BY_FIPS: dict[int, str] = {6037: "Los Angeles", 6059: "Orange", 6111: "Ventura"}

# Year the assessment roll describes; a home's age is counted from it.
ASSESSMENT_YEAR = 2017

SQFT_PER_ACRE = 43560.0

# Right-closed age bins, in years, and their labels.
AGE_EDGES = (0, 5, 10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 110, 120, 130, 140)
AGE_LABELS = (0, .066, .133, .20, .266, .333, .40, .466, .533, .60, .666, .733, .8, .866, .933)

# Right-closed lot-size bins, in acres, and their labels.
ACRES_EDGES = (0, .10, .15, .25, .5, 1, 5, 10, 20, 50, 200)
ACRES_LABELS = (0, .1, .2, .3, .4, .5, .6, .7, .8, .9)

# Right-closed floor-area bins, in square feet, and their labels.
SQFT_EDGES = (0, 800, 1000, 1250, 1500, 2000, 2500, 3000, 4000, 7000, 12000)
SQFT_LABELS = (0, .1, .2, .3, .4, .5, .6, .7, .8, .9)


def num(name: str) -> Column:
    """Double column with NaN read as null."""
    c = F.col(name).cast("double")
    return F.when(~F.isnan(c), c)


def safe_divide(a: Column, b: Column) -> Column:
    """a / b, null when either side is missing or b is zero."""
    return F.when(b != 0, a / b)


def map_values(c: Column, mapping: dict) -> Column:
    """Look ``c`` up in a small literal map; unmatched or null keys give null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def county(fips: Column) -> Column:
    return map_values(fips, COUNTY_BY_FIPS)


def age(yearbuilt: Column, year: int = ASSESSMENT_YEAR) -> Column:
    return F.lit(float(year)) - yearbuilt


def taxrate(taxamount: Column, taxvalue: Column) -> Column:
    return safe_divide(taxamount, taxvalue) * F.lit(100.0)


def acres(lotsize: Column) -> Column:
    return lotsize / F.lit(SQFT_PER_ACRE)


def property_feature_columns() -> dict[str, Column]:
    """county, age, age_bin, taxrate, acres, acres_bin, sqft_bin, bath_bed_ratio,
    in that order, from the parcel columns they derive from."""
    a = age(num("yearbuilt"))
    ac = acres(num("lotsizesquarefeet"))
    return {
        "county": county(F.col("fips")),
        "age": a,
        "age_bin": cut(a, AGE_EDGES, AGE_LABELS),
        "taxrate": taxrate(num("taxamount"), num("taxvaluedollarcnt")),
        "acres": ac,
        "acres_bin": cut(ac, ACRES_EDGES, ACRES_LABELS),
        "sqft_bin": cut(num("calculatedfinishedsquarefeet"), SQFT_EDGES, SQFT_LABELS),
        "bath_bed_ratio": safe_divide(num("bathroomcnt"), num("bedroomcnt")),
    }


def label_with_prefix(c: Column, prefix: str) -> Column:
    """Text label such as ``cluster_0`` from a prefix and a value."""
    return F.concat(F.lit(prefix), c.cast("string"))
