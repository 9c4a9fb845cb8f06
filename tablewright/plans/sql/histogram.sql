-- Ten left-closed bins for every numeric parcel column.
SELECT * FROM (WITH v AS (SELECT CAST(parcelid AS DOUBLE) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'parcelid' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT CAST(id AS DOUBLE) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'id' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT CAST(airconditioningtypeid AS DOUBLE) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'airconditioningtypeid' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT CAST(architecturalstyletypeid AS DOUBLE) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'architecturalstyletypeid' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT (CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'bathroomcnt' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT (CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'bedroomcnt' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT CAST(buildingclasstypeid AS DOUBLE) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'buildingclasstypeid' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT CAST(buildingqualitytypeid AS DOUBLE) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'buildingqualitytypeid' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT (CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'calculatedbathnbr' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT (CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'calculatedfinishedsquarefeet' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT (CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'finishedsquarefeet12' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT CAST(fips AS DOUBLE) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'fips' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT (CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'fullbathcnt' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT CAST(heatingorsystemtypeid AS DOUBLE) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'heatingorsystemtypeid' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT (CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'latitude' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT (CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'longitude' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT (CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'lotsizesquarefeet' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT CAST(propertylandusetypeid AS DOUBLE) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'propertylandusetypeid' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT (CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'censustractandblock' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT (CASE WHEN isnan(regionidcity) THEN NULL ELSE regionidcity END) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'regionidcity' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT (CASE WHEN isnan(regionidcounty) THEN NULL ELSE regionidcounty END) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'regionidcounty' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT (CASE WHEN isnan(regionidzip) THEN NULL ELSE regionidzip END) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'regionidzip' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT (CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'roomcnt' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT CAST(storytypeid AS DOUBLE) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'storytypeid' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT CAST(typeconstructiontypeid AS DOUBLE) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'typeconstructiontypeid' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT CAST(unitcnt AS DOUBLE) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'unitcnt' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT (CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'yearbuilt' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT (CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'structuretaxvaluedollarcnt' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT (CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'taxvaluedollarcnt' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT (CASE WHEN isnan(assessmentyear) THEN NULL ELSE assessmentyear END) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'assessmentyear' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT (CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'landtaxvaluedollarcnt' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT (CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'taxamount' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
