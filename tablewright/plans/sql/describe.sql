-- Count, mean, sample deviation, min, exact quartiles and max per numeric parcel column.
SELECT 'parcelid' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CAST(parcelid AS DOUBLE) AS v FROM parcels)
UNION ALL
SELECT 'id' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CAST(id AS DOUBLE) AS v FROM parcels)
UNION ALL
SELECT 'airconditioningtypeid' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CAST(airconditioningtypeid AS DOUBLE) AS v FROM parcels)
UNION ALL
SELECT 'architecturalstyletypeid' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CAST(architecturalstyletypeid AS DOUBLE) AS v FROM parcels)
UNION ALL
SELECT 'bathroomcnt' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT (CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS v FROM parcels)
UNION ALL
SELECT 'bedroomcnt' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT (CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS v FROM parcels)
UNION ALL
SELECT 'buildingclasstypeid' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CAST(buildingclasstypeid AS DOUBLE) AS v FROM parcels)
UNION ALL
SELECT 'buildingqualitytypeid' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CAST(buildingqualitytypeid AS DOUBLE) AS v FROM parcels)
UNION ALL
SELECT 'calculatedbathnbr' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT (CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS v FROM parcels)
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT (CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS v FROM parcels)
UNION ALL
SELECT 'finishedsquarefeet12' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT (CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS v FROM parcels)
UNION ALL
SELECT 'fips' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CAST(fips AS DOUBLE) AS v FROM parcels)
UNION ALL
SELECT 'fullbathcnt' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT (CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS v FROM parcels)
UNION ALL
SELECT 'heatingorsystemtypeid' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CAST(heatingorsystemtypeid AS DOUBLE) AS v FROM parcels)
UNION ALL
SELECT 'latitude' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT (CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS v FROM parcels)
UNION ALL
SELECT 'longitude' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT (CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS v FROM parcels)
UNION ALL
SELECT 'lotsizesquarefeet' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT (CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS v FROM parcels)
UNION ALL
SELECT 'propertylandusetypeid' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CAST(propertylandusetypeid AS DOUBLE) AS v FROM parcels)
UNION ALL
SELECT 'censustractandblock' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT (CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS v FROM parcels)
UNION ALL
SELECT 'regionidcity' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT (CASE WHEN isnan(regionidcity) THEN NULL ELSE regionidcity END) AS v FROM parcels)
UNION ALL
SELECT 'regionidcounty' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT (CASE WHEN isnan(regionidcounty) THEN NULL ELSE regionidcounty END) AS v FROM parcels)
UNION ALL
SELECT 'regionidzip' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT (CASE WHEN isnan(regionidzip) THEN NULL ELSE regionidzip END) AS v FROM parcels)
UNION ALL
SELECT 'roomcnt' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT (CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS v FROM parcels)
UNION ALL
SELECT 'storytypeid' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CAST(storytypeid AS DOUBLE) AS v FROM parcels)
UNION ALL
SELECT 'typeconstructiontypeid' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CAST(typeconstructiontypeid AS DOUBLE) AS v FROM parcels)
UNION ALL
SELECT 'unitcnt' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CAST(unitcnt AS DOUBLE) AS v FROM parcels)
UNION ALL
SELECT 'yearbuilt' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT (CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END) AS v FROM parcels)
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT (CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS v FROM parcels)
UNION ALL
SELECT 'taxvaluedollarcnt' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT (CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS v FROM parcels)
UNION ALL
SELECT 'assessmentyear' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT (CASE WHEN isnan(assessmentyear) THEN NULL ELSE assessmentyear END) AS v FROM parcels)
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT (CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS v FROM parcels)
UNION ALL
SELECT 'taxamount' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT (CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS v FROM parcels)
