-- Parcel columns with at least one missing value.
SELECT * FROM (SELECT 'parcelid' AS column_name, count_if((parcelid IS NULL)) AS num_rows_missing, CAST(count_if((parcelid IS NULL)) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'id' AS column_name, count_if((id IS NULL)) AS num_rows_missing, CAST(count_if((id IS NULL)) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'airconditioningtypeid' AS column_name, count_if((airconditioningtypeid IS NULL)) AS num_rows_missing, CAST(count_if((airconditioningtypeid IS NULL)) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'architecturalstyletypeid' AS column_name, count_if((architecturalstyletypeid IS NULL)) AS num_rows_missing, CAST(count_if((architecturalstyletypeid IS NULL)) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'bathroomcnt' AS column_name, count_if((bathroomcnt IS NULL OR isnan(bathroomcnt))) AS num_rows_missing, CAST(count_if((bathroomcnt IS NULL OR isnan(bathroomcnt))) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'bedroomcnt' AS column_name, count_if((bedroomcnt IS NULL OR isnan(bedroomcnt))) AS num_rows_missing, CAST(count_if((bedroomcnt IS NULL OR isnan(bedroomcnt))) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'buildingclasstypeid' AS column_name, count_if((buildingclasstypeid IS NULL)) AS num_rows_missing, CAST(count_if((buildingclasstypeid IS NULL)) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'buildingqualitytypeid' AS column_name, count_if((buildingqualitytypeid IS NULL)) AS num_rows_missing, CAST(count_if((buildingqualitytypeid IS NULL)) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'calculatedbathnbr' AS column_name, count_if((calculatedbathnbr IS NULL OR isnan(calculatedbathnbr))) AS num_rows_missing, CAST(count_if((calculatedbathnbr IS NULL OR isnan(calculatedbathnbr))) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name, count_if((calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet))) AS num_rows_missing, CAST(count_if((calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet))) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'finishedsquarefeet12' AS column_name, count_if((finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12))) AS num_rows_missing, CAST(count_if((finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12))) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'fips' AS column_name, count_if((fips IS NULL)) AS num_rows_missing, CAST(count_if((fips IS NULL)) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'fullbathcnt' AS column_name, count_if((fullbathcnt IS NULL OR isnan(fullbathcnt))) AS num_rows_missing, CAST(count_if((fullbathcnt IS NULL OR isnan(fullbathcnt))) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'heatingorsystemtypeid' AS column_name, count_if((heatingorsystemtypeid IS NULL)) AS num_rows_missing, CAST(count_if((heatingorsystemtypeid IS NULL)) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'latitude' AS column_name, count_if((latitude IS NULL OR isnan(latitude))) AS num_rows_missing, CAST(count_if((latitude IS NULL OR isnan(latitude))) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'longitude' AS column_name, count_if((longitude IS NULL OR isnan(longitude))) AS num_rows_missing, CAST(count_if((longitude IS NULL OR isnan(longitude))) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'lotsizesquarefeet' AS column_name, count_if((lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet))) AS num_rows_missing, CAST(count_if((lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet))) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'propertycountylandusecode' AS column_name, count_if((propertycountylandusecode IS NULL)) AS num_rows_missing, CAST(count_if((propertycountylandusecode IS NULL)) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'propertylandusetypeid' AS column_name, count_if((propertylandusetypeid IS NULL)) AS num_rows_missing, CAST(count_if((propertylandusetypeid IS NULL)) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'propertyzoningdesc' AS column_name, count_if((propertyzoningdesc IS NULL)) AS num_rows_missing, CAST(count_if((propertyzoningdesc IS NULL)) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'censustractandblock' AS column_name, count_if((censustractandblock IS NULL OR isnan(censustractandblock))) AS num_rows_missing, CAST(count_if((censustractandblock IS NULL OR isnan(censustractandblock))) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'regionidcity' AS column_name, count_if((regionidcity IS NULL OR isnan(regionidcity))) AS num_rows_missing, CAST(count_if((regionidcity IS NULL OR isnan(regionidcity))) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'regionidcounty' AS column_name, count_if((regionidcounty IS NULL OR isnan(regionidcounty))) AS num_rows_missing, CAST(count_if((regionidcounty IS NULL OR isnan(regionidcounty))) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'regionidzip' AS column_name, count_if((regionidzip IS NULL OR isnan(regionidzip))) AS num_rows_missing, CAST(count_if((regionidzip IS NULL OR isnan(regionidzip))) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'roomcnt' AS column_name, count_if((roomcnt IS NULL OR isnan(roomcnt))) AS num_rows_missing, CAST(count_if((roomcnt IS NULL OR isnan(roomcnt))) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'storytypeid' AS column_name, count_if((storytypeid IS NULL)) AS num_rows_missing, CAST(count_if((storytypeid IS NULL)) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'typeconstructiontypeid' AS column_name, count_if((typeconstructiontypeid IS NULL)) AS num_rows_missing, CAST(count_if((typeconstructiontypeid IS NULL)) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'unitcnt' AS column_name, count_if((unitcnt IS NULL)) AS num_rows_missing, CAST(count_if((unitcnt IS NULL)) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'yearbuilt' AS column_name, count_if((yearbuilt IS NULL OR isnan(yearbuilt))) AS num_rows_missing, CAST(count_if((yearbuilt IS NULL OR isnan(yearbuilt))) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS column_name, count_if((structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt))) AS num_rows_missing, CAST(count_if((structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt))) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'taxvaluedollarcnt' AS column_name, count_if((taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt))) AS num_rows_missing, CAST(count_if((taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt))) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'assessmentyear' AS column_name, count_if((assessmentyear IS NULL OR isnan(assessmentyear))) AS num_rows_missing, CAST(count_if((assessmentyear IS NULL OR isnan(assessmentyear))) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS column_name, count_if((landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt))) AS num_rows_missing, CAST(count_if((landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt))) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels
UNION ALL
SELECT 'taxamount' AS column_name, count_if((taxamount IS NULL OR isnan(taxamount))) AS num_rows_missing, CAST(count_if((taxamount IS NULL OR isnan(taxamount))) AS DOUBLE) / count(*) AS pct_rows_missing FROM parcels) WHERE num_rows_missing > 0
