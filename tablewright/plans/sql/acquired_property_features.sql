-- Acquired homes with the derived features added.
SELECT a.*,
       CASE a.fips WHEN 6037 THEN 'Los Angeles' WHEN 6059 THEN 'Orange' WHEN 6111 THEN 'Ventura' END AS county,
       (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) AS age,
       (CASE WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) > CAST(0.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) <= CAST(5.0 AS DOUBLE) THEN CAST(0.0 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) > CAST(5.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) <= CAST(10.0 AS DOUBLE) THEN CAST(0.066 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) > CAST(10.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) <= CAST(20.0 AS DOUBLE) THEN CAST(0.133 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) > CAST(20.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) <= CAST(30.0 AS DOUBLE) THEN CAST(0.2 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) > CAST(30.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) <= CAST(40.0 AS DOUBLE) THEN CAST(0.266 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) > CAST(40.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) <= CAST(50.0 AS DOUBLE) THEN CAST(0.333 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) > CAST(50.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) <= CAST(60.0 AS DOUBLE) THEN CAST(0.4 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) > CAST(60.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) <= CAST(70.0 AS DOUBLE) THEN CAST(0.466 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) > CAST(70.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) <= CAST(80.0 AS DOUBLE) THEN CAST(0.533 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) > CAST(80.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) <= CAST(90.0 AS DOUBLE) THEN CAST(0.6 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) > CAST(90.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) <= CAST(100.0 AS DOUBLE) THEN CAST(0.666 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) > CAST(100.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) <= CAST(110.0 AS DOUBLE) THEN CAST(0.733 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) > CAST(110.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) <= CAST(120.0 AS DOUBLE) THEN CAST(0.8 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) > CAST(120.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) <= CAST(130.0 AS DOUBLE) THEN CAST(0.866 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) > CAST(130.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(a.yearbuilt) THEN NULL ELSE a.yearbuilt END)) <= CAST(140.0 AS DOUBLE) THEN CAST(0.933 AS DOUBLE) END) AS age_bin,
       (CASE WHEN (CASE WHEN isnan(a.taxvaluedollarcnt) THEN NULL ELSE a.taxvaluedollarcnt END) <> 0 THEN (CASE WHEN isnan(a.taxamount) THEN NULL ELSE a.taxamount END) / (CASE WHEN isnan(a.taxvaluedollarcnt) THEN NULL ELSE a.taxvaluedollarcnt END) END) * CAST(100.0 AS DOUBLE) AS taxrate,
       ((CASE WHEN isnan(a.lotsizesquarefeet) THEN NULL ELSE a.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) AS acres,
       (CASE WHEN ((CASE WHEN isnan(a.lotsizesquarefeet) THEN NULL ELSE a.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.0 AS DOUBLE) AND ((CASE WHEN isnan(a.lotsizesquarefeet) THEN NULL ELSE a.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(0.1 AS DOUBLE) THEN CAST(0.0 AS DOUBLE) WHEN ((CASE WHEN isnan(a.lotsizesquarefeet) THEN NULL ELSE a.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.1 AS DOUBLE) AND ((CASE WHEN isnan(a.lotsizesquarefeet) THEN NULL ELSE a.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(0.15 AS DOUBLE) THEN CAST(0.1 AS DOUBLE) WHEN ((CASE WHEN isnan(a.lotsizesquarefeet) THEN NULL ELSE a.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.15 AS DOUBLE) AND ((CASE WHEN isnan(a.lotsizesquarefeet) THEN NULL ELSE a.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(0.25 AS DOUBLE) THEN CAST(0.2 AS DOUBLE) WHEN ((CASE WHEN isnan(a.lotsizesquarefeet) THEN NULL ELSE a.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.25 AS DOUBLE) AND ((CASE WHEN isnan(a.lotsizesquarefeet) THEN NULL ELSE a.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(0.5 AS DOUBLE) THEN CAST(0.3 AS DOUBLE) WHEN ((CASE WHEN isnan(a.lotsizesquarefeet) THEN NULL ELSE a.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.5 AS DOUBLE) AND ((CASE WHEN isnan(a.lotsizesquarefeet) THEN NULL ELSE a.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(1.0 AS DOUBLE) THEN CAST(0.4 AS DOUBLE) WHEN ((CASE WHEN isnan(a.lotsizesquarefeet) THEN NULL ELSE a.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(1.0 AS DOUBLE) AND ((CASE WHEN isnan(a.lotsizesquarefeet) THEN NULL ELSE a.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(5.0 AS DOUBLE) THEN CAST(0.5 AS DOUBLE) WHEN ((CASE WHEN isnan(a.lotsizesquarefeet) THEN NULL ELSE a.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(5.0 AS DOUBLE) AND ((CASE WHEN isnan(a.lotsizesquarefeet) THEN NULL ELSE a.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(10.0 AS DOUBLE) THEN CAST(0.6 AS DOUBLE) WHEN ((CASE WHEN isnan(a.lotsizesquarefeet) THEN NULL ELSE a.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(10.0 AS DOUBLE) AND ((CASE WHEN isnan(a.lotsizesquarefeet) THEN NULL ELSE a.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(20.0 AS DOUBLE) THEN CAST(0.7 AS DOUBLE) WHEN ((CASE WHEN isnan(a.lotsizesquarefeet) THEN NULL ELSE a.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(20.0 AS DOUBLE) AND ((CASE WHEN isnan(a.lotsizesquarefeet) THEN NULL ELSE a.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(50.0 AS DOUBLE) THEN CAST(0.8 AS DOUBLE) WHEN ((CASE WHEN isnan(a.lotsizesquarefeet) THEN NULL ELSE a.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(50.0 AS DOUBLE) AND ((CASE WHEN isnan(a.lotsizesquarefeet) THEN NULL ELSE a.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(200.0 AS DOUBLE) THEN CAST(0.9 AS DOUBLE) END) AS acres_bin,
       (CASE WHEN (CASE WHEN isnan(a.calculatedfinishedsquarefeet) THEN NULL ELSE a.calculatedfinishedsquarefeet END) > CAST(0.0 AS DOUBLE) AND (CASE WHEN isnan(a.calculatedfinishedsquarefeet) THEN NULL ELSE a.calculatedfinishedsquarefeet END) <= CAST(800.0 AS DOUBLE) THEN CAST(0.0 AS DOUBLE) WHEN (CASE WHEN isnan(a.calculatedfinishedsquarefeet) THEN NULL ELSE a.calculatedfinishedsquarefeet END) > CAST(800.0 AS DOUBLE) AND (CASE WHEN isnan(a.calculatedfinishedsquarefeet) THEN NULL ELSE a.calculatedfinishedsquarefeet END) <= CAST(1000.0 AS DOUBLE) THEN CAST(0.1 AS DOUBLE) WHEN (CASE WHEN isnan(a.calculatedfinishedsquarefeet) THEN NULL ELSE a.calculatedfinishedsquarefeet END) > CAST(1000.0 AS DOUBLE) AND (CASE WHEN isnan(a.calculatedfinishedsquarefeet) THEN NULL ELSE a.calculatedfinishedsquarefeet END) <= CAST(1250.0 AS DOUBLE) THEN CAST(0.2 AS DOUBLE) WHEN (CASE WHEN isnan(a.calculatedfinishedsquarefeet) THEN NULL ELSE a.calculatedfinishedsquarefeet END) > CAST(1250.0 AS DOUBLE) AND (CASE WHEN isnan(a.calculatedfinishedsquarefeet) THEN NULL ELSE a.calculatedfinishedsquarefeet END) <= CAST(1500.0 AS DOUBLE) THEN CAST(0.3 AS DOUBLE) WHEN (CASE WHEN isnan(a.calculatedfinishedsquarefeet) THEN NULL ELSE a.calculatedfinishedsquarefeet END) > CAST(1500.0 AS DOUBLE) AND (CASE WHEN isnan(a.calculatedfinishedsquarefeet) THEN NULL ELSE a.calculatedfinishedsquarefeet END) <= CAST(2000.0 AS DOUBLE) THEN CAST(0.4 AS DOUBLE) WHEN (CASE WHEN isnan(a.calculatedfinishedsquarefeet) THEN NULL ELSE a.calculatedfinishedsquarefeet END) > CAST(2000.0 AS DOUBLE) AND (CASE WHEN isnan(a.calculatedfinishedsquarefeet) THEN NULL ELSE a.calculatedfinishedsquarefeet END) <= CAST(2500.0 AS DOUBLE) THEN CAST(0.5 AS DOUBLE) WHEN (CASE WHEN isnan(a.calculatedfinishedsquarefeet) THEN NULL ELSE a.calculatedfinishedsquarefeet END) > CAST(2500.0 AS DOUBLE) AND (CASE WHEN isnan(a.calculatedfinishedsquarefeet) THEN NULL ELSE a.calculatedfinishedsquarefeet END) <= CAST(3000.0 AS DOUBLE) THEN CAST(0.6 AS DOUBLE) WHEN (CASE WHEN isnan(a.calculatedfinishedsquarefeet) THEN NULL ELSE a.calculatedfinishedsquarefeet END) > CAST(3000.0 AS DOUBLE) AND (CASE WHEN isnan(a.calculatedfinishedsquarefeet) THEN NULL ELSE a.calculatedfinishedsquarefeet END) <= CAST(4000.0 AS DOUBLE) THEN CAST(0.7 AS DOUBLE) WHEN (CASE WHEN isnan(a.calculatedfinishedsquarefeet) THEN NULL ELSE a.calculatedfinishedsquarefeet END) > CAST(4000.0 AS DOUBLE) AND (CASE WHEN isnan(a.calculatedfinishedsquarefeet) THEN NULL ELSE a.calculatedfinishedsquarefeet END) <= CAST(7000.0 AS DOUBLE) THEN CAST(0.8 AS DOUBLE) WHEN (CASE WHEN isnan(a.calculatedfinishedsquarefeet) THEN NULL ELSE a.calculatedfinishedsquarefeet END) > CAST(7000.0 AS DOUBLE) AND (CASE WHEN isnan(a.calculatedfinishedsquarefeet) THEN NULL ELSE a.calculatedfinishedsquarefeet END) <= CAST(12000.0 AS DOUBLE) THEN CAST(0.9 AS DOUBLE) END) AS sqft_bin,
       (CASE WHEN (CASE WHEN isnan(a.bedroomcnt) THEN NULL ELSE a.bedroomcnt END) <> 0 THEN (CASE WHEN isnan(a.bathroomcnt) THEN NULL ELSE a.bathroomcnt END) / (CASE WHEN isnan(a.bedroomcnt) THEN NULL ELSE a.bedroomcnt END) END) AS bath_bed_ratio
  FROM (WITH latest AS (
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
   AND p.propertylandusetypeid = 261) a
