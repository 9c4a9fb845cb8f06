-- Six parcel columns with missing values filled by each column's most frequent value.
SELECT parcelid,
       id,
       airconditioningtypeid,
       architecturalstyletypeid,
       bathroomcnt,
       bedroomcnt,
       buildingclasstypeid,
       buildingqualitytypeid,
       CASE WHEN (calculatedbathnbr IS NULL OR isnan(calculatedbathnbr)) THEN (SELECT v FROM (SELECT calculatedbathnbr AS v, count(*) AS c FROM parcels WHERE NOT isnan(calculatedbathnbr) GROUP BY calculatedbathnbr) ORDER BY c DESC, v LIMIT 1) ELSE calculatedbathnbr END AS calculatedbathnbr,
       calculatedfinishedsquarefeet,
       finishedsquarefeet12,
       fips,
       CASE WHEN (fullbathcnt IS NULL OR isnan(fullbathcnt)) THEN (SELECT v FROM (SELECT fullbathcnt AS v, count(*) AS c FROM parcels WHERE NOT isnan(fullbathcnt) GROUP BY fullbathcnt) ORDER BY c DESC, v LIMIT 1) ELSE fullbathcnt END AS fullbathcnt,
       heatingorsystemtypeid,
       latitude,
       longitude,
       lotsizesquarefeet,
       propertycountylandusecode,
       propertylandusetypeid,
       propertyzoningdesc,
       CASE WHEN (censustractandblock IS NULL OR isnan(censustractandblock)) THEN (SELECT v FROM (SELECT censustractandblock AS v, count(*) AS c FROM parcels WHERE NOT isnan(censustractandblock) GROUP BY censustractandblock) ORDER BY c DESC, v LIMIT 1) ELSE censustractandblock END AS censustractandblock,
       CASE WHEN (regionidcity IS NULL OR isnan(regionidcity)) THEN (SELECT v FROM (SELECT regionidcity AS v, count(*) AS c FROM parcels WHERE NOT isnan(regionidcity) GROUP BY regionidcity) ORDER BY c DESC, v LIMIT 1) ELSE regionidcity END AS regionidcity,
       regionidcounty,
       CASE WHEN (regionidzip IS NULL OR isnan(regionidzip)) THEN (SELECT v FROM (SELECT regionidzip AS v, count(*) AS c FROM parcels WHERE NOT isnan(regionidzip) GROUP BY regionidzip) ORDER BY c DESC, v LIMIT 1) ELSE regionidzip END AS regionidzip,
       roomcnt,
       storytypeid,
       typeconstructiontypeid,
       unitcnt,
       CASE WHEN (yearbuilt IS NULL OR isnan(yearbuilt)) THEN (SELECT v FROM (SELECT yearbuilt AS v, count(*) AS c FROM parcels WHERE NOT isnan(yearbuilt) GROUP BY yearbuilt) ORDER BY c DESC, v LIMIT 1) ELSE yearbuilt END AS yearbuilt,
       structuretaxvaluedollarcnt,
       taxvaluedollarcnt,
       assessmentyear,
       landtaxvaluedollarcnt,
       taxamount
  FROM parcels
