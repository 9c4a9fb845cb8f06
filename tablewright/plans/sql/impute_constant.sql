-- Missing unit counts set to 0 and missing zoning and land-use text to a marker.
SELECT parcelid, id, airconditioningtypeid, architecturalstyletypeid, bathroomcnt, bedroomcnt, buildingclasstypeid, buildingqualitytypeid, calculatedbathnbr, calculatedfinishedsquarefeet, finishedsquarefeet12, fips, fullbathcnt, heatingorsystemtypeid, latitude, longitude, lotsizesquarefeet, coalesce(propertycountylandusecode, 'missing_value') AS propertycountylandusecode, propertylandusetypeid, coalesce(propertyzoningdesc, 'missing_value') AS propertyzoningdesc, censustractandblock, regionidcity, regionidcounty, regionidzip, roomcnt, storytypeid, typeconstructiontypeid, coalesce(unitcnt, 0) AS unitcnt, yearbuilt, structuretaxvaluedollarcnt, taxvaluedollarcnt, assessmentyear, landtaxvaluedollarcnt, taxamount FROM parcels
