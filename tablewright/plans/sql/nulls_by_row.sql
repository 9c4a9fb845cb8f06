-- How many parcel records miss each number of columns.
SELECT CAST(m AS INTEGER) AS num_cols_missing, m * 100.0::DOUBLE / 34 AS pct_cols_missing, count(*) AS num_rows
  FROM (SELECT CAST((parcelid IS NULL) AS INTEGER) + CAST((id IS NULL) AS INTEGER) + CAST((airconditioningtypeid IS NULL) AS INTEGER) + CAST((architecturalstyletypeid IS NULL) AS INTEGER) + CAST((bathroomcnt IS NULL OR isnan(bathroomcnt)) AS INTEGER) + CAST((bedroomcnt IS NULL OR isnan(bedroomcnt)) AS INTEGER) + CAST((buildingclasstypeid IS NULL) AS INTEGER) + CAST((buildingqualitytypeid IS NULL) AS INTEGER) + CAST((calculatedbathnbr IS NULL OR isnan(calculatedbathnbr)) AS INTEGER) + CAST((calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet)) AS INTEGER) + CAST((finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12)) AS INTEGER) + CAST((fips IS NULL) AS INTEGER) + CAST((fullbathcnt IS NULL OR isnan(fullbathcnt)) AS INTEGER) + CAST((heatingorsystemtypeid IS NULL) AS INTEGER) + CAST((latitude IS NULL OR isnan(latitude)) AS INTEGER) + CAST((longitude IS NULL OR isnan(longitude)) AS INTEGER) + CAST((lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet)) AS INTEGER) + CAST((propertycountylandusecode IS NULL) AS INTEGER) + CAST((propertylandusetypeid IS NULL) AS INTEGER) + CAST((propertyzoningdesc IS NULL) AS INTEGER) + CAST((censustractandblock IS NULL OR isnan(censustractandblock)) AS INTEGER) + CAST((regionidcity IS NULL OR isnan(regionidcity)) AS INTEGER) + CAST((regionidcounty IS NULL OR isnan(regionidcounty)) AS INTEGER) + CAST((regionidzip IS NULL OR isnan(regionidzip)) AS INTEGER) + CAST((roomcnt IS NULL OR isnan(roomcnt)) AS INTEGER) + CAST((storytypeid IS NULL) AS INTEGER) + CAST((typeconstructiontypeid IS NULL) AS INTEGER) + CAST((unitcnt IS NULL) AS INTEGER) + CAST((yearbuilt IS NULL OR isnan(yearbuilt)) AS INTEGER) + CAST((structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt)) AS INTEGER) + CAST((taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt)) AS INTEGER) + CAST((assessmentyear IS NULL OR isnan(assessmentyear)) AS INTEGER) + CAST((landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt)) AS INTEGER) + CAST((taxamount IS NULL OR isnan(taxamount)) AS INTEGER) AS m FROM parcels) GROUP BY m
