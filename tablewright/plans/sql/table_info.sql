-- Name, position, type and non-missing count of every parcel column.
SELECT 'parcelid' AS column_name, CAST(1 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (parcelid IS NULL)) AS non_null FROM parcels
UNION ALL
SELECT 'id' AS column_name, CAST(2 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (id IS NULL)) AS non_null FROM parcels
UNION ALL
SELECT 'airconditioningtypeid' AS column_name, CAST(3 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (airconditioningtypeid IS NULL)) AS non_null FROM parcels
UNION ALL
SELECT 'architecturalstyletypeid' AS column_name, CAST(4 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (architecturalstyletypeid IS NULL)) AS non_null FROM parcels
UNION ALL
SELECT 'bathroomcnt' AS column_name, CAST(5 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (bathroomcnt IS NULL OR isnan(bathroomcnt))) AS non_null FROM parcels
UNION ALL
SELECT 'bedroomcnt' AS column_name, CAST(6 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (bedroomcnt IS NULL OR isnan(bedroomcnt))) AS non_null FROM parcels
UNION ALL
SELECT 'buildingclasstypeid' AS column_name, CAST(7 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (buildingclasstypeid IS NULL)) AS non_null FROM parcels
UNION ALL
SELECT 'buildingqualitytypeid' AS column_name, CAST(8 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (buildingqualitytypeid IS NULL)) AS non_null FROM parcels
UNION ALL
SELECT 'calculatedbathnbr' AS column_name, CAST(9 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (calculatedbathnbr IS NULL OR isnan(calculatedbathnbr))) AS non_null FROM parcels
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name, CAST(10 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet))) AS non_null FROM parcels
UNION ALL
SELECT 'finishedsquarefeet12' AS column_name, CAST(11 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12))) AS non_null FROM parcels
UNION ALL
SELECT 'fips' AS column_name, CAST(12 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (fips IS NULL)) AS non_null FROM parcels
UNION ALL
SELECT 'fullbathcnt' AS column_name, CAST(13 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (fullbathcnt IS NULL OR isnan(fullbathcnt))) AS non_null FROM parcels
UNION ALL
SELECT 'heatingorsystemtypeid' AS column_name, CAST(14 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (heatingorsystemtypeid IS NULL)) AS non_null FROM parcels
UNION ALL
SELECT 'latitude' AS column_name, CAST(15 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (latitude IS NULL OR isnan(latitude))) AS non_null FROM parcels
UNION ALL
SELECT 'longitude' AS column_name, CAST(16 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (longitude IS NULL OR isnan(longitude))) AS non_null FROM parcels
UNION ALL
SELECT 'lotsizesquarefeet' AS column_name, CAST(17 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet))) AS non_null FROM parcels
UNION ALL
SELECT 'propertycountylandusecode' AS column_name, CAST(18 AS INTEGER) AS position, 'string' AS data_type, count_if(NOT (propertycountylandusecode IS NULL)) AS non_null FROM parcels
UNION ALL
SELECT 'propertylandusetypeid' AS column_name, CAST(19 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (propertylandusetypeid IS NULL)) AS non_null FROM parcels
UNION ALL
SELECT 'propertyzoningdesc' AS column_name, CAST(20 AS INTEGER) AS position, 'string' AS data_type, count_if(NOT (propertyzoningdesc IS NULL)) AS non_null FROM parcels
UNION ALL
SELECT 'censustractandblock' AS column_name, CAST(21 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (censustractandblock IS NULL OR isnan(censustractandblock))) AS non_null FROM parcels
UNION ALL
SELECT 'regionidcity' AS column_name, CAST(22 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (regionidcity IS NULL OR isnan(regionidcity))) AS non_null FROM parcels
UNION ALL
SELECT 'regionidcounty' AS column_name, CAST(23 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (regionidcounty IS NULL OR isnan(regionidcounty))) AS non_null FROM parcels
UNION ALL
SELECT 'regionidzip' AS column_name, CAST(24 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (regionidzip IS NULL OR isnan(regionidzip))) AS non_null FROM parcels
UNION ALL
SELECT 'roomcnt' AS column_name, CAST(25 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (roomcnt IS NULL OR isnan(roomcnt))) AS non_null FROM parcels
UNION ALL
SELECT 'storytypeid' AS column_name, CAST(26 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (storytypeid IS NULL)) AS non_null FROM parcels
UNION ALL
SELECT 'typeconstructiontypeid' AS column_name, CAST(27 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (typeconstructiontypeid IS NULL)) AS non_null FROM parcels
UNION ALL
SELECT 'unitcnt' AS column_name, CAST(28 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (unitcnt IS NULL)) AS non_null FROM parcels
UNION ALL
SELECT 'yearbuilt' AS column_name, CAST(29 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (yearbuilt IS NULL OR isnan(yearbuilt))) AS non_null FROM parcels
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS column_name, CAST(30 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt))) AS non_null FROM parcels
UNION ALL
SELECT 'taxvaluedollarcnt' AS column_name, CAST(31 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt))) AS non_null FROM parcels
UNION ALL
SELECT 'assessmentyear' AS column_name, CAST(32 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (assessmentyear IS NULL OR isnan(assessmentyear))) AS non_null FROM parcels
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS column_name, CAST(33 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt))) AS non_null FROM parcels
UNION ALL
SELECT 'taxamount' AS column_name, CAST(34 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (taxamount IS NULL OR isnan(taxamount))) AS non_null FROM parcels
