-- Parcels holding at least half of their columns, rounded half to even.
SELECT * FROM parcels WHERE CAST(NOT (parcelid IS NULL) AS INTEGER) + CAST(NOT (id IS NULL) AS INTEGER) + CAST(NOT (airconditioningtypeid IS NULL) AS INTEGER) + CAST(NOT (architecturalstyletypeid IS NULL) AS INTEGER) + CAST(NOT (bathroomcnt IS NULL OR isnan(bathroomcnt)) AS INTEGER) + CAST(NOT (bedroomcnt IS NULL OR isnan(bedroomcnt)) AS INTEGER) + CAST(NOT (buildingclasstypeid IS NULL) AS INTEGER) + CAST(NOT (buildingqualitytypeid IS NULL) AS INTEGER) + CAST(NOT (calculatedbathnbr IS NULL OR isnan(calculatedbathnbr)) AS INTEGER) + CAST(NOT (calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet)) AS INTEGER) + CAST(NOT (finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12)) AS INTEGER) + CAST(NOT (fips IS NULL) AS INTEGER) + CAST(NOT (fullbathcnt IS NULL OR isnan(fullbathcnt)) AS INTEGER) + CAST(NOT (heatingorsystemtypeid IS NULL) AS INTEGER) + CAST(NOT (latitude IS NULL OR isnan(latitude)) AS INTEGER) + CAST(NOT (longitude IS NULL OR isnan(longitude)) AS INTEGER) + CAST(NOT (lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet)) AS INTEGER) + CAST(NOT (propertycountylandusecode IS NULL) AS INTEGER) + CAST(NOT (propertylandusetypeid IS NULL) AS INTEGER) + CAST(NOT (propertyzoningdesc IS NULL) AS INTEGER) + CAST(NOT (censustractandblock IS NULL OR isnan(censustractandblock)) AS INTEGER) + CAST(NOT (regionidcity IS NULL OR isnan(regionidcity)) AS INTEGER) + CAST(NOT (regionidcounty IS NULL OR isnan(regionidcounty)) AS INTEGER) + CAST(NOT (regionidzip IS NULL OR isnan(regionidzip)) AS INTEGER) + CAST(NOT (roomcnt IS NULL OR isnan(roomcnt)) AS INTEGER) + CAST(NOT (storytypeid IS NULL) AS INTEGER) + CAST(NOT (typeconstructiontypeid IS NULL) AS INTEGER) + CAST(NOT (unitcnt IS NULL) AS INTEGER) + CAST(NOT (yearbuilt IS NULL OR isnan(yearbuilt)) AS INTEGER) + CAST(NOT (structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt)) AS INTEGER) + CAST(NOT (taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt)) AS INTEGER) + CAST(NOT (assessmentyear IS NULL OR isnan(assessmentyear)) AS INTEGER) + CAST(NOT (landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt)) AS INTEGER) + CAST(NOT (taxamount IS NULL OR isnan(taxamount)) AS INTEGER) >= round_even(0.5 * 34, 0)
