-- Homes (land use 261) with coordinates, each with its latest sale and the seven code descriptions.
WITH latest AS (
SELECT parcelid, id, logerror, transactiondate
  FROM (SELECT *, row_number() OVER (PARTITION BY parcelid
                 ORDER BY (transactiondate IS NULL) DESC, transactiondate DESC, id DESC) AS rn
          FROM (SELECT DISTINCT id, parcelid, logerror, transactiondate FROM parcel_sales))
 WHERE rn = 1
)
SELECT l.parcelid, l.id, l.logerror, l.transactiondate,
       p.airconditioningtypeid, p.architecturalstyletypeid, p.bathroomcnt, p.bedroomcnt, p.buildingclasstypeid, p.buildingqualitytypeid, p.calculatedbathnbr, p.calculatedfinishedsquarefeet, p.finishedsquarefeet12, p.fips, p.fullbathcnt, p.heatingorsystemtypeid, p.latitude, p.longitude, p.lotsizesquarefeet, p.propertycountylandusecode, p.propertylandusetypeid, p.propertyzoningdesc, p.censustractandblock, p.regionidcity, p.regionidcounty, p.regionidzip, p.roomcnt, p.storytypeid, p.typeconstructiontypeid, p.unitcnt, p.yearbuilt, p.structuretaxvaluedollarcnt, p.taxvaluedollarcnt, p.assessmentyear, p.landtaxvaluedollarcnt, p.taxamount,
       airconditioningtype.airconditioningdesc, architecturalstyletype.architecturalstyledesc, buildingclasstype.buildingclassdesc, heatingorsystemtype.heatingorsystemdesc, propertylandusetype.propertylandusedesc, storytype.storydesc, typeconstructiontype.typeconstructiondesc
  FROM latest l
  JOIN parcels p ON p.parcelid = l.parcelid
  LEFT JOIN airconditioningtype airconditioningtype ON p.airconditioningtypeid = airconditioningtype.airconditioningtypeid
  LEFT JOIN architecturalstyletype architecturalstyletype ON p.architecturalstyletypeid = architecturalstyletype.architecturalstyletypeid
  LEFT JOIN buildingclasstype buildingclasstype ON p.buildingclasstypeid = buildingclasstype.buildingclasstypeid
  LEFT JOIN heatingorsystemtype heatingorsystemtype ON p.heatingorsystemtypeid = heatingorsystemtype.heatingorsystemtypeid
  LEFT JOIN propertylandusetype propertylandusetype ON p.propertylandusetypeid = propertylandusetype.propertylandusetypeid
  LEFT JOIN storytype storytype ON p.storytypeid = storytype.storytypeid
  LEFT JOIN typeconstructiontype typeconstructiontype ON p.typeconstructiontypeid = typeconstructiontype.typeconstructiontypeid
 WHERE p.latitude IS NOT NULL AND NOT isnan(p.latitude)
   AND p.longitude IS NOT NULL AND NOT isnan(p.longitude)
   AND p.propertylandusetypeid = 261
