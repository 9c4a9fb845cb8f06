-- One profile row per parcel column.
SELECT 'parcelid' AS column_name, CAST(1 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (parcelid IS NULL)) AS non_null, count(*) AS n_rows, count(CAST(parcelid AS DOUBLE)) AS count, avg(CAST(parcelid AS DOUBLE)) AS mean, stddev_samp(CAST(parcelid AS DOUBLE)) AS std, min(CAST(parcelid AS DOUBLE)) AS min, quantile_cont(CAST(parcelid AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(parcelid AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(parcelid AS DOUBLE), 0.75) AS p75, max(CAST(parcelid AS DOUBLE)) AS max FROM parcels
UNION ALL
SELECT 'id' AS column_name, CAST(2 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (id IS NULL)) AS non_null, count(*) AS n_rows, count(CAST(id AS DOUBLE)) AS count, avg(CAST(id AS DOUBLE)) AS mean, stddev_samp(CAST(id AS DOUBLE)) AS std, min(CAST(id AS DOUBLE)) AS min, quantile_cont(CAST(id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(id AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(id AS DOUBLE), 0.75) AS p75, max(CAST(id AS DOUBLE)) AS max FROM parcels
UNION ALL
SELECT 'airconditioningtypeid' AS column_name, CAST(3 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (airconditioningtypeid IS NULL)) AS non_null, count(*) AS n_rows, count(CAST(airconditioningtypeid AS DOUBLE)) AS count, avg(CAST(airconditioningtypeid AS DOUBLE)) AS mean, stddev_samp(CAST(airconditioningtypeid AS DOUBLE)) AS std, min(CAST(airconditioningtypeid AS DOUBLE)) AS min, quantile_cont(CAST(airconditioningtypeid AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(airconditioningtypeid AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(airconditioningtypeid AS DOUBLE), 0.75) AS p75, max(CAST(airconditioningtypeid AS DOUBLE)) AS max FROM parcels
UNION ALL
SELECT 'architecturalstyletypeid' AS column_name, CAST(4 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (architecturalstyletypeid IS NULL)) AS non_null, count(*) AS n_rows, count(CAST(architecturalstyletypeid AS DOUBLE)) AS count, avg(CAST(architecturalstyletypeid AS DOUBLE)) AS mean, stddev_samp(CAST(architecturalstyletypeid AS DOUBLE)) AS std, min(CAST(architecturalstyletypeid AS DOUBLE)) AS min, quantile_cont(CAST(architecturalstyletypeid AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(architecturalstyletypeid AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(architecturalstyletypeid AS DOUBLE), 0.75) AS p75, max(CAST(architecturalstyletypeid AS DOUBLE)) AS max FROM parcels
UNION ALL
SELECT 'bathroomcnt' AS column_name, CAST(5 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (bathroomcnt IS NULL OR isnan(bathroomcnt))) AS non_null, count(*) AS n_rows, count((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END)) AS count, avg((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END)) AS mean, stddev_samp((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END)) AS std, min((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END)) AS min, quantile_cont((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END), 0.75) AS p75, max((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END)) AS max FROM parcels
UNION ALL
SELECT 'bedroomcnt' AS column_name, CAST(6 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (bedroomcnt IS NULL OR isnan(bedroomcnt))) AS non_null, count(*) AS n_rows, count((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END)) AS count, avg((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END)) AS mean, stddev_samp((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END)) AS std, min((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END)) AS min, quantile_cont((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END), 0.75) AS p75, max((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END)) AS max FROM parcels
UNION ALL
SELECT 'buildingclasstypeid' AS column_name, CAST(7 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (buildingclasstypeid IS NULL)) AS non_null, count(*) AS n_rows, count(CAST(buildingclasstypeid AS DOUBLE)) AS count, avg(CAST(buildingclasstypeid AS DOUBLE)) AS mean, stddev_samp(CAST(buildingclasstypeid AS DOUBLE)) AS std, min(CAST(buildingclasstypeid AS DOUBLE)) AS min, quantile_cont(CAST(buildingclasstypeid AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(buildingclasstypeid AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(buildingclasstypeid AS DOUBLE), 0.75) AS p75, max(CAST(buildingclasstypeid AS DOUBLE)) AS max FROM parcels
UNION ALL
SELECT 'buildingqualitytypeid' AS column_name, CAST(8 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (buildingqualitytypeid IS NULL)) AS non_null, count(*) AS n_rows, count(CAST(buildingqualitytypeid AS DOUBLE)) AS count, avg(CAST(buildingqualitytypeid AS DOUBLE)) AS mean, stddev_samp(CAST(buildingqualitytypeid AS DOUBLE)) AS std, min(CAST(buildingqualitytypeid AS DOUBLE)) AS min, quantile_cont(CAST(buildingqualitytypeid AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(buildingqualitytypeid AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(buildingqualitytypeid AS DOUBLE), 0.75) AS p75, max(CAST(buildingqualitytypeid AS DOUBLE)) AS max FROM parcels
UNION ALL
SELECT 'calculatedbathnbr' AS column_name, CAST(9 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (calculatedbathnbr IS NULL OR isnan(calculatedbathnbr))) AS non_null, count(*) AS n_rows, count((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END)) AS count, avg((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END)) AS mean, stddev_samp((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END)) AS std, min((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END)) AS min, quantile_cont((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END), 0.75) AS p75, max((CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END)) AS max FROM parcels
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name, CAST(10 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet))) AS non_null, count(*) AS n_rows, count((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END)) AS count, avg((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END)) AS mean, stddev_samp((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END)) AS std, min((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END)) AS min, quantile_cont((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END), 0.75) AS p75, max((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END)) AS max FROM parcels
UNION ALL
SELECT 'finishedsquarefeet12' AS column_name, CAST(11 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12))) AS non_null, count(*) AS n_rows, count((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END)) AS count, avg((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END)) AS mean, stddev_samp((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END)) AS std, min((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END)) AS min, quantile_cont((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END), 0.75) AS p75, max((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END)) AS max FROM parcels
UNION ALL
SELECT 'fips' AS column_name, CAST(12 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (fips IS NULL)) AS non_null, count(*) AS n_rows, count(CAST(fips AS DOUBLE)) AS count, avg(CAST(fips AS DOUBLE)) AS mean, stddev_samp(CAST(fips AS DOUBLE)) AS std, min(CAST(fips AS DOUBLE)) AS min, quantile_cont(CAST(fips AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(fips AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(fips AS DOUBLE), 0.75) AS p75, max(CAST(fips AS DOUBLE)) AS max FROM parcels
UNION ALL
SELECT 'fullbathcnt' AS column_name, CAST(13 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (fullbathcnt IS NULL OR isnan(fullbathcnt))) AS non_null, count(*) AS n_rows, count((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END)) AS count, avg((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END)) AS mean, stddev_samp((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END)) AS std, min((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END)) AS min, quantile_cont((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END), 0.75) AS p75, max((CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END)) AS max FROM parcels
UNION ALL
SELECT 'heatingorsystemtypeid' AS column_name, CAST(14 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (heatingorsystemtypeid IS NULL)) AS non_null, count(*) AS n_rows, count(CAST(heatingorsystemtypeid AS DOUBLE)) AS count, avg(CAST(heatingorsystemtypeid AS DOUBLE)) AS mean, stddev_samp(CAST(heatingorsystemtypeid AS DOUBLE)) AS std, min(CAST(heatingorsystemtypeid AS DOUBLE)) AS min, quantile_cont(CAST(heatingorsystemtypeid AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(heatingorsystemtypeid AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(heatingorsystemtypeid AS DOUBLE), 0.75) AS p75, max(CAST(heatingorsystemtypeid AS DOUBLE)) AS max FROM parcels
UNION ALL
SELECT 'latitude' AS column_name, CAST(15 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (latitude IS NULL OR isnan(latitude))) AS non_null, count(*) AS n_rows, count((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END)) AS count, avg((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END)) AS mean, stddev_samp((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END)) AS std, min((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END)) AS min, quantile_cont((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END), 0.75) AS p75, max((CASE WHEN isnan(latitude) THEN NULL ELSE latitude END)) AS max FROM parcels
UNION ALL
SELECT 'longitude' AS column_name, CAST(16 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (longitude IS NULL OR isnan(longitude))) AS non_null, count(*) AS n_rows, count((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END)) AS count, avg((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END)) AS mean, stddev_samp((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END)) AS std, min((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END)) AS min, quantile_cont((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END), 0.75) AS p75, max((CASE WHEN isnan(longitude) THEN NULL ELSE longitude END)) AS max FROM parcels
UNION ALL
SELECT 'lotsizesquarefeet' AS column_name, CAST(17 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet))) AS non_null, count(*) AS n_rows, count((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END)) AS count, avg((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END)) AS mean, stddev_samp((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END)) AS std, min((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END)) AS min, quantile_cont((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END), 0.75) AS p75, max((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END)) AS max FROM parcels
UNION ALL
SELECT 'propertycountylandusecode' AS column_name, CAST(18 AS INTEGER) AS position, 'string' AS data_type, count_if(NOT (propertycountylandusecode IS NULL)) AS non_null, count(*) AS n_rows, CAST(NULL AS BIGINT) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM parcels
UNION ALL
SELECT 'propertylandusetypeid' AS column_name, CAST(19 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (propertylandusetypeid IS NULL)) AS non_null, count(*) AS n_rows, count(CAST(propertylandusetypeid AS DOUBLE)) AS count, avg(CAST(propertylandusetypeid AS DOUBLE)) AS mean, stddev_samp(CAST(propertylandusetypeid AS DOUBLE)) AS std, min(CAST(propertylandusetypeid AS DOUBLE)) AS min, quantile_cont(CAST(propertylandusetypeid AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(propertylandusetypeid AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(propertylandusetypeid AS DOUBLE), 0.75) AS p75, max(CAST(propertylandusetypeid AS DOUBLE)) AS max FROM parcels
UNION ALL
SELECT 'propertyzoningdesc' AS column_name, CAST(20 AS INTEGER) AS position, 'string' AS data_type, count_if(NOT (propertyzoningdesc IS NULL)) AS non_null, count(*) AS n_rows, CAST(NULL AS BIGINT) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM parcels
UNION ALL
SELECT 'censustractandblock' AS column_name, CAST(21 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (censustractandblock IS NULL OR isnan(censustractandblock))) AS non_null, count(*) AS n_rows, count((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END)) AS count, avg((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END)) AS mean, stddev_samp((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END)) AS std, min((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END)) AS min, quantile_cont((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END), 0.75) AS p75, max((CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END)) AS max FROM parcels
UNION ALL
SELECT 'regionidcity' AS column_name, CAST(22 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (regionidcity IS NULL OR isnan(regionidcity))) AS non_null, count(*) AS n_rows, count((CASE WHEN isnan(regionidcity) THEN NULL ELSE regionidcity END)) AS count, avg((CASE WHEN isnan(regionidcity) THEN NULL ELSE regionidcity END)) AS mean, stddev_samp((CASE WHEN isnan(regionidcity) THEN NULL ELSE regionidcity END)) AS std, min((CASE WHEN isnan(regionidcity) THEN NULL ELSE regionidcity END)) AS min, quantile_cont((CASE WHEN isnan(regionidcity) THEN NULL ELSE regionidcity END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(regionidcity) THEN NULL ELSE regionidcity END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(regionidcity) THEN NULL ELSE regionidcity END), 0.75) AS p75, max((CASE WHEN isnan(regionidcity) THEN NULL ELSE regionidcity END)) AS max FROM parcels
UNION ALL
SELECT 'regionidcounty' AS column_name, CAST(23 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (regionidcounty IS NULL OR isnan(regionidcounty))) AS non_null, count(*) AS n_rows, count((CASE WHEN isnan(regionidcounty) THEN NULL ELSE regionidcounty END)) AS count, avg((CASE WHEN isnan(regionidcounty) THEN NULL ELSE regionidcounty END)) AS mean, stddev_samp((CASE WHEN isnan(regionidcounty) THEN NULL ELSE regionidcounty END)) AS std, min((CASE WHEN isnan(regionidcounty) THEN NULL ELSE regionidcounty END)) AS min, quantile_cont((CASE WHEN isnan(regionidcounty) THEN NULL ELSE regionidcounty END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(regionidcounty) THEN NULL ELSE regionidcounty END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(regionidcounty) THEN NULL ELSE regionidcounty END), 0.75) AS p75, max((CASE WHEN isnan(regionidcounty) THEN NULL ELSE regionidcounty END)) AS max FROM parcels
UNION ALL
SELECT 'regionidzip' AS column_name, CAST(24 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (regionidzip IS NULL OR isnan(regionidzip))) AS non_null, count(*) AS n_rows, count((CASE WHEN isnan(regionidzip) THEN NULL ELSE regionidzip END)) AS count, avg((CASE WHEN isnan(regionidzip) THEN NULL ELSE regionidzip END)) AS mean, stddev_samp((CASE WHEN isnan(regionidzip) THEN NULL ELSE regionidzip END)) AS std, min((CASE WHEN isnan(regionidzip) THEN NULL ELSE regionidzip END)) AS min, quantile_cont((CASE WHEN isnan(regionidzip) THEN NULL ELSE regionidzip END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(regionidzip) THEN NULL ELSE regionidzip END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(regionidzip) THEN NULL ELSE regionidzip END), 0.75) AS p75, max((CASE WHEN isnan(regionidzip) THEN NULL ELSE regionidzip END)) AS max FROM parcels
UNION ALL
SELECT 'roomcnt' AS column_name, CAST(25 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (roomcnt IS NULL OR isnan(roomcnt))) AS non_null, count(*) AS n_rows, count((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END)) AS count, avg((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END)) AS mean, stddev_samp((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END)) AS std, min((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END)) AS min, quantile_cont((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END), 0.75) AS p75, max((CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END)) AS max FROM parcels
UNION ALL
SELECT 'storytypeid' AS column_name, CAST(26 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (storytypeid IS NULL)) AS non_null, count(*) AS n_rows, count(CAST(storytypeid AS DOUBLE)) AS count, avg(CAST(storytypeid AS DOUBLE)) AS mean, stddev_samp(CAST(storytypeid AS DOUBLE)) AS std, min(CAST(storytypeid AS DOUBLE)) AS min, quantile_cont(CAST(storytypeid AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(storytypeid AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(storytypeid AS DOUBLE), 0.75) AS p75, max(CAST(storytypeid AS DOUBLE)) AS max FROM parcels
UNION ALL
SELECT 'typeconstructiontypeid' AS column_name, CAST(27 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (typeconstructiontypeid IS NULL)) AS non_null, count(*) AS n_rows, count(CAST(typeconstructiontypeid AS DOUBLE)) AS count, avg(CAST(typeconstructiontypeid AS DOUBLE)) AS mean, stddev_samp(CAST(typeconstructiontypeid AS DOUBLE)) AS std, min(CAST(typeconstructiontypeid AS DOUBLE)) AS min, quantile_cont(CAST(typeconstructiontypeid AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(typeconstructiontypeid AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(typeconstructiontypeid AS DOUBLE), 0.75) AS p75, max(CAST(typeconstructiontypeid AS DOUBLE)) AS max FROM parcels
UNION ALL
SELECT 'unitcnt' AS column_name, CAST(28 AS INTEGER) AS position, 'bigint' AS data_type, count_if(NOT (unitcnt IS NULL)) AS non_null, count(*) AS n_rows, count(CAST(unitcnt AS DOUBLE)) AS count, avg(CAST(unitcnt AS DOUBLE)) AS mean, stddev_samp(CAST(unitcnt AS DOUBLE)) AS std, min(CAST(unitcnt AS DOUBLE)) AS min, quantile_cont(CAST(unitcnt AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(unitcnt AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(unitcnt AS DOUBLE), 0.75) AS p75, max(CAST(unitcnt AS DOUBLE)) AS max FROM parcels
UNION ALL
SELECT 'yearbuilt' AS column_name, CAST(29 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (yearbuilt IS NULL OR isnan(yearbuilt))) AS non_null, count(*) AS n_rows, count((CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END)) AS count, avg((CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END)) AS mean, stddev_samp((CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END)) AS std, min((CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END)) AS min, quantile_cont((CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END), 0.75) AS p75, max((CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END)) AS max FROM parcels
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS column_name, CAST(30 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt))) AS non_null, count(*) AS n_rows, count((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END)) AS count, avg((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END)) AS mean, stddev_samp((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END)) AS std, min((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END)) AS min, quantile_cont((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END), 0.75) AS p75, max((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END)) AS max FROM parcels
UNION ALL
SELECT 'taxvaluedollarcnt' AS column_name, CAST(31 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt))) AS non_null, count(*) AS n_rows, count((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END)) AS count, avg((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END)) AS mean, stddev_samp((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END)) AS std, min((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END)) AS min, quantile_cont((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END), 0.75) AS p75, max((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END)) AS max FROM parcels
UNION ALL
SELECT 'assessmentyear' AS column_name, CAST(32 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (assessmentyear IS NULL OR isnan(assessmentyear))) AS non_null, count(*) AS n_rows, count((CASE WHEN isnan(assessmentyear) THEN NULL ELSE assessmentyear END)) AS count, avg((CASE WHEN isnan(assessmentyear) THEN NULL ELSE assessmentyear END)) AS mean, stddev_samp((CASE WHEN isnan(assessmentyear) THEN NULL ELSE assessmentyear END)) AS std, min((CASE WHEN isnan(assessmentyear) THEN NULL ELSE assessmentyear END)) AS min, quantile_cont((CASE WHEN isnan(assessmentyear) THEN NULL ELSE assessmentyear END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(assessmentyear) THEN NULL ELSE assessmentyear END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(assessmentyear) THEN NULL ELSE assessmentyear END), 0.75) AS p75, max((CASE WHEN isnan(assessmentyear) THEN NULL ELSE assessmentyear END)) AS max FROM parcels
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS column_name, CAST(33 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt))) AS non_null, count(*) AS n_rows, count((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END)) AS count, avg((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END)) AS mean, stddev_samp((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END)) AS std, min((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END)) AS min, quantile_cont((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END), 0.75) AS p75, max((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END)) AS max FROM parcels
UNION ALL
SELECT 'taxamount' AS column_name, CAST(34 AS INTEGER) AS position, 'double' AS data_type, count_if(NOT (taxamount IS NULL OR isnan(taxamount))) AS non_null, count(*) AS n_rows, count((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END)) AS count, avg((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END)) AS mean, stddev_samp((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END)) AS std, min((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END)) AS min, quantile_cont((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END), 0.25) AS p25, quantile_cont((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END), 0.5) AS p50, quantile_cont((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END), 0.75) AS p75, max((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END)) AS max FROM parcels
