WITH codes AS (
    SELECT 'airconditioningtype' AS lookup, airconditioningtypeid AS code, airconditioningdesc AS description FROM airconditioningtype
    UNION ALL SELECT 'architecturalstyletype' AS lookup, architecturalstyletypeid AS code, architecturalstyledesc AS description FROM architecturalstyletype
    UNION ALL SELECT 'buildingclasstype' AS lookup, buildingclasstypeid AS code, buildingclassdesc AS description FROM buildingclasstype
    UNION ALL SELECT 'heatingorsystemtype' AS lookup, heatingorsystemtypeid AS code, heatingorsystemdesc AS description FROM heatingorsystemtype
    UNION ALL SELECT 'propertylandusetype' AS lookup, propertylandusetypeid AS code, propertylandusedesc AS description FROM propertylandusetype
    UNION ALL SELECT 'storytype' AS lookup, storytypeid AS code, storydesc AS description FROM storytype
    UNION ALL SELECT 'typeconstructiontype' AS lookup, typeconstructiontypeid AS code, typeconstructiondesc AS description FROM typeconstructiontype
), used AS (
    SELECT 'airconditioningtype' AS lookup, airconditioningtypeid AS code FROM parcels
    UNION ALL SELECT 'architecturalstyletype' AS lookup, architecturalstyletypeid AS code FROM parcels
    UNION ALL SELECT 'buildingclasstype' AS lookup, buildingclasstypeid AS code FROM parcels
    UNION ALL SELECT 'heatingorsystemtype' AS lookup, heatingorsystemtypeid AS code FROM parcels
    UNION ALL SELECT 'propertylandusetype' AS lookup, propertylandusetypeid AS code FROM parcels
    UNION ALL SELECT 'storytype' AS lookup, storytypeid AS code FROM parcels
    UNION ALL SELECT 'typeconstructiontype' AS lookup, typeconstructiontypeid AS code FROM parcels
)
SELECT lookup, code, description, coalesce(n, 0) AS n
FROM (SELECT * FROM codes WHERE code IS NOT NULL)
FULL JOIN (SELECT lookup, code, count(*) AS n FROM used WHERE code IS NOT NULL GROUP BY ALL) USING (lookup, code)
