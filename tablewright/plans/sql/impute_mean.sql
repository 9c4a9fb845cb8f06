-- Six parcel columns with missing values filled by each column's mean.
SELECT parcelid,
       id,
       airconditioningtypeid,
       architecturalstyletypeid,
       bathroomcnt,
       bedroomcnt,
       buildingclasstypeid,
       buildingqualitytypeid,
       calculatedbathnbr,
       calculatedfinishedsquarefeet,
       CASE WHEN (finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12)) THEN (SELECT avg((CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END)) FROM parcels) ELSE finishedsquarefeet12 END AS finishedsquarefeet12,
       fips,
       fullbathcnt,
       heatingorsystemtypeid,
       latitude,
       longitude,
       CASE WHEN (lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet)) THEN (SELECT avg((CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END)) FROM parcels) ELSE lotsizesquarefeet END AS lotsizesquarefeet,
       propertycountylandusecode,
       propertylandusetypeid,
       propertyzoningdesc,
       censustractandblock,
       regionidcity,
       regionidcounty,
       regionidzip,
       roomcnt,
       storytypeid,
       typeconstructiontypeid,
       unitcnt,
       yearbuilt,
       CASE WHEN (structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt)) THEN (SELECT avg((CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END)) FROM parcels) ELSE structuretaxvaluedollarcnt END AS structuretaxvaluedollarcnt,
       CASE WHEN (taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt)) THEN (SELECT avg((CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END)) FROM parcels) ELSE taxvaluedollarcnt END AS taxvaluedollarcnt,
       assessmentyear,
       CASE WHEN (landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt)) THEN (SELECT avg((CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END)) FROM parcels) ELSE landtaxvaluedollarcnt END AS landtaxvaluedollarcnt,
       CASE WHEN (taxamount IS NULL OR isnan(taxamount)) THEN (SELECT avg((CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END)) FROM parcels) ELSE taxamount END AS taxamount
  FROM parcels
