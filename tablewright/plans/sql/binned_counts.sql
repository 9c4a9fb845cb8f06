-- Assessed total value in ten right-closed equal-width bins.
SELECT * FROM (WITH v AS (SELECT (CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS x FROM parcels),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT lo, hi,
                   CASE WHEN hi = lo THEN lo - (CASE WHEN lo = 0 THEN CAST(0.001 AS DOUBLE) ELSE CAST(0.001 AS DOUBLE) * abs(lo) END) ELSE lo END AS a,
                   CASE WHEN hi = lo THEN hi + (CASE WHEN lo = 0 THEN CAST(0.001 AS DOUBLE) ELSE CAST(0.001 AS DOUBLE) * abs(hi) END) ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b
                           WHEN i = 0 AND hi <> lo THEN lo - CAST(0.001 AS DOUBLE) * (hi - lo)
                           ELSE a + i * ((b - a) / 10) END AS edge
              FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x > bins.lo AND x <= bins.hi) AS n
   FROM bins)
