-- Ten-bin histograms of age, taxrate, acres and bath_bed_ratio.
SELECT * FROM (WITH v AS (SELECT age AS x FROM (SELECT CASE p.fips WHEN 6037 THEN 'Los Angeles' WHEN 6059 THEN 'Orange' WHEN 6111 THEN 'Ventura' END AS county,
       (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) AS age,
       (CASE WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(0.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(5.0 AS DOUBLE) THEN CAST(0.0 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(5.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(10.0 AS DOUBLE) THEN CAST(0.066 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(10.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(20.0 AS DOUBLE) THEN CAST(0.133 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(20.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(30.0 AS DOUBLE) THEN CAST(0.2 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(30.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(40.0 AS DOUBLE) THEN CAST(0.266 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(40.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(50.0 AS DOUBLE) THEN CAST(0.333 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(50.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(60.0 AS DOUBLE) THEN CAST(0.4 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(60.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(70.0 AS DOUBLE) THEN CAST(0.466 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(70.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(80.0 AS DOUBLE) THEN CAST(0.533 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(80.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(90.0 AS DOUBLE) THEN CAST(0.6 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(90.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(100.0 AS DOUBLE) THEN CAST(0.666 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(100.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(110.0 AS DOUBLE) THEN CAST(0.733 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(110.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(120.0 AS DOUBLE) THEN CAST(0.8 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(120.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(130.0 AS DOUBLE) THEN CAST(0.866 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(130.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(140.0 AS DOUBLE) THEN CAST(0.933 AS DOUBLE) END) AS age_bin,
       (CASE WHEN (CASE WHEN isnan(p.taxvaluedollarcnt) THEN NULL ELSE p.taxvaluedollarcnt END) <> 0 THEN (CASE WHEN isnan(p.taxamount) THEN NULL ELSE p.taxamount END) / (CASE WHEN isnan(p.taxvaluedollarcnt) THEN NULL ELSE p.taxvaluedollarcnt END) END) * CAST(100.0 AS DOUBLE) AS taxrate,
       ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) AS acres,
       (CASE WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(0.1 AS DOUBLE) THEN CAST(0.0 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.1 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(0.15 AS DOUBLE) THEN CAST(0.1 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.15 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(0.25 AS DOUBLE) THEN CAST(0.2 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.25 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(0.5 AS DOUBLE) THEN CAST(0.3 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.5 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(1.0 AS DOUBLE) THEN CAST(0.4 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(1.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(5.0 AS DOUBLE) THEN CAST(0.5 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(5.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(10.0 AS DOUBLE) THEN CAST(0.6 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(10.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(20.0 AS DOUBLE) THEN CAST(0.7 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(20.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(50.0 AS DOUBLE) THEN CAST(0.8 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(50.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(200.0 AS DOUBLE) THEN CAST(0.9 AS DOUBLE) END) AS acres_bin,
       (CASE WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(0.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(800.0 AS DOUBLE) THEN CAST(0.0 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(800.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(1000.0 AS DOUBLE) THEN CAST(0.1 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(1000.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(1250.0 AS DOUBLE) THEN CAST(0.2 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(1250.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(1500.0 AS DOUBLE) THEN CAST(0.3 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(1500.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(2000.0 AS DOUBLE) THEN CAST(0.4 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(2000.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(2500.0 AS DOUBLE) THEN CAST(0.5 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(2500.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(3000.0 AS DOUBLE) THEN CAST(0.6 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(3000.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(4000.0 AS DOUBLE) THEN CAST(0.7 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(4000.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(7000.0 AS DOUBLE) THEN CAST(0.8 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(7000.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(12000.0 AS DOUBLE) THEN CAST(0.9 AS DOUBLE) END) AS sqft_bin,
       (CASE WHEN (CASE WHEN isnan(p.bedroomcnt) THEN NULL ELSE p.bedroomcnt END) <> 0 THEN (CASE WHEN isnan(p.bathroomcnt) THEN NULL ELSE p.bathroomcnt END) / (CASE WHEN isnan(p.bedroomcnt) THEN NULL ELSE p.bedroomcnt END) END) AS bath_bed_ratio FROM parcels p)),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'age' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT taxrate AS x FROM (SELECT CASE p.fips WHEN 6037 THEN 'Los Angeles' WHEN 6059 THEN 'Orange' WHEN 6111 THEN 'Ventura' END AS county,
       (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) AS age,
       (CASE WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(0.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(5.0 AS DOUBLE) THEN CAST(0.0 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(5.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(10.0 AS DOUBLE) THEN CAST(0.066 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(10.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(20.0 AS DOUBLE) THEN CAST(0.133 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(20.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(30.0 AS DOUBLE) THEN CAST(0.2 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(30.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(40.0 AS DOUBLE) THEN CAST(0.266 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(40.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(50.0 AS DOUBLE) THEN CAST(0.333 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(50.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(60.0 AS DOUBLE) THEN CAST(0.4 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(60.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(70.0 AS DOUBLE) THEN CAST(0.466 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(70.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(80.0 AS DOUBLE) THEN CAST(0.533 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(80.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(90.0 AS DOUBLE) THEN CAST(0.6 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(90.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(100.0 AS DOUBLE) THEN CAST(0.666 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(100.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(110.0 AS DOUBLE) THEN CAST(0.733 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(110.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(120.0 AS DOUBLE) THEN CAST(0.8 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(120.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(130.0 AS DOUBLE) THEN CAST(0.866 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(130.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(140.0 AS DOUBLE) THEN CAST(0.933 AS DOUBLE) END) AS age_bin,
       (CASE WHEN (CASE WHEN isnan(p.taxvaluedollarcnt) THEN NULL ELSE p.taxvaluedollarcnt END) <> 0 THEN (CASE WHEN isnan(p.taxamount) THEN NULL ELSE p.taxamount END) / (CASE WHEN isnan(p.taxvaluedollarcnt) THEN NULL ELSE p.taxvaluedollarcnt END) END) * CAST(100.0 AS DOUBLE) AS taxrate,
       ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) AS acres,
       (CASE WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(0.1 AS DOUBLE) THEN CAST(0.0 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.1 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(0.15 AS DOUBLE) THEN CAST(0.1 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.15 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(0.25 AS DOUBLE) THEN CAST(0.2 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.25 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(0.5 AS DOUBLE) THEN CAST(0.3 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.5 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(1.0 AS DOUBLE) THEN CAST(0.4 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(1.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(5.0 AS DOUBLE) THEN CAST(0.5 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(5.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(10.0 AS DOUBLE) THEN CAST(0.6 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(10.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(20.0 AS DOUBLE) THEN CAST(0.7 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(20.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(50.0 AS DOUBLE) THEN CAST(0.8 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(50.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(200.0 AS DOUBLE) THEN CAST(0.9 AS DOUBLE) END) AS acres_bin,
       (CASE WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(0.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(800.0 AS DOUBLE) THEN CAST(0.0 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(800.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(1000.0 AS DOUBLE) THEN CAST(0.1 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(1000.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(1250.0 AS DOUBLE) THEN CAST(0.2 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(1250.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(1500.0 AS DOUBLE) THEN CAST(0.3 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(1500.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(2000.0 AS DOUBLE) THEN CAST(0.4 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(2000.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(2500.0 AS DOUBLE) THEN CAST(0.5 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(2500.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(3000.0 AS DOUBLE) THEN CAST(0.6 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(3000.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(4000.0 AS DOUBLE) THEN CAST(0.7 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(4000.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(7000.0 AS DOUBLE) THEN CAST(0.8 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(7000.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(12000.0 AS DOUBLE) THEN CAST(0.9 AS DOUBLE) END) AS sqft_bin,
       (CASE WHEN (CASE WHEN isnan(p.bedroomcnt) THEN NULL ELSE p.bedroomcnt END) <> 0 THEN (CASE WHEN isnan(p.bathroomcnt) THEN NULL ELSE p.bathroomcnt END) / (CASE WHEN isnan(p.bedroomcnt) THEN NULL ELSE p.bedroomcnt END) END) AS bath_bed_ratio FROM parcels p)),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'taxrate' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT acres AS x FROM (SELECT CASE p.fips WHEN 6037 THEN 'Los Angeles' WHEN 6059 THEN 'Orange' WHEN 6111 THEN 'Ventura' END AS county,
       (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) AS age,
       (CASE WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(0.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(5.0 AS DOUBLE) THEN CAST(0.0 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(5.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(10.0 AS DOUBLE) THEN CAST(0.066 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(10.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(20.0 AS DOUBLE) THEN CAST(0.133 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(20.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(30.0 AS DOUBLE) THEN CAST(0.2 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(30.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(40.0 AS DOUBLE) THEN CAST(0.266 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(40.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(50.0 AS DOUBLE) THEN CAST(0.333 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(50.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(60.0 AS DOUBLE) THEN CAST(0.4 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(60.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(70.0 AS DOUBLE) THEN CAST(0.466 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(70.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(80.0 AS DOUBLE) THEN CAST(0.533 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(80.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(90.0 AS DOUBLE) THEN CAST(0.6 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(90.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(100.0 AS DOUBLE) THEN CAST(0.666 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(100.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(110.0 AS DOUBLE) THEN CAST(0.733 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(110.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(120.0 AS DOUBLE) THEN CAST(0.8 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(120.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(130.0 AS DOUBLE) THEN CAST(0.866 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(130.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(140.0 AS DOUBLE) THEN CAST(0.933 AS DOUBLE) END) AS age_bin,
       (CASE WHEN (CASE WHEN isnan(p.taxvaluedollarcnt) THEN NULL ELSE p.taxvaluedollarcnt END) <> 0 THEN (CASE WHEN isnan(p.taxamount) THEN NULL ELSE p.taxamount END) / (CASE WHEN isnan(p.taxvaluedollarcnt) THEN NULL ELSE p.taxvaluedollarcnt END) END) * CAST(100.0 AS DOUBLE) AS taxrate,
       ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) AS acres,
       (CASE WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(0.1 AS DOUBLE) THEN CAST(0.0 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.1 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(0.15 AS DOUBLE) THEN CAST(0.1 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.15 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(0.25 AS DOUBLE) THEN CAST(0.2 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.25 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(0.5 AS DOUBLE) THEN CAST(0.3 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.5 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(1.0 AS DOUBLE) THEN CAST(0.4 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(1.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(5.0 AS DOUBLE) THEN CAST(0.5 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(5.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(10.0 AS DOUBLE) THEN CAST(0.6 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(10.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(20.0 AS DOUBLE) THEN CAST(0.7 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(20.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(50.0 AS DOUBLE) THEN CAST(0.8 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(50.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(200.0 AS DOUBLE) THEN CAST(0.9 AS DOUBLE) END) AS acres_bin,
       (CASE WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(0.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(800.0 AS DOUBLE) THEN CAST(0.0 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(800.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(1000.0 AS DOUBLE) THEN CAST(0.1 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(1000.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(1250.0 AS DOUBLE) THEN CAST(0.2 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(1250.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(1500.0 AS DOUBLE) THEN CAST(0.3 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(1500.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(2000.0 AS DOUBLE) THEN CAST(0.4 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(2000.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(2500.0 AS DOUBLE) THEN CAST(0.5 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(2500.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(3000.0 AS DOUBLE) THEN CAST(0.6 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(3000.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(4000.0 AS DOUBLE) THEN CAST(0.7 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(4000.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(7000.0 AS DOUBLE) THEN CAST(0.8 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(7000.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(12000.0 AS DOUBLE) THEN CAST(0.9 AS DOUBLE) END) AS sqft_bin,
       (CASE WHEN (CASE WHEN isnan(p.bedroomcnt) THEN NULL ELSE p.bedroomcnt END) <> 0 THEN (CASE WHEN isnan(p.bathroomcnt) THEN NULL ELSE p.bathroomcnt END) / (CASE WHEN isnan(p.bedroomcnt) THEN NULL ELSE p.bedroomcnt END) END) AS bath_bed_ratio FROM parcels p)),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'acres' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
UNION ALL
SELECT * FROM (WITH v AS (SELECT bath_bed_ratio AS x FROM (SELECT CASE p.fips WHEN 6037 THEN 'Los Angeles' WHEN 6059 THEN 'Orange' WHEN 6111 THEN 'Ventura' END AS county,
       (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) AS age,
       (CASE WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(0.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(5.0 AS DOUBLE) THEN CAST(0.0 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(5.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(10.0 AS DOUBLE) THEN CAST(0.066 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(10.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(20.0 AS DOUBLE) THEN CAST(0.133 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(20.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(30.0 AS DOUBLE) THEN CAST(0.2 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(30.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(40.0 AS DOUBLE) THEN CAST(0.266 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(40.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(50.0 AS DOUBLE) THEN CAST(0.333 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(50.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(60.0 AS DOUBLE) THEN CAST(0.4 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(60.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(70.0 AS DOUBLE) THEN CAST(0.466 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(70.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(80.0 AS DOUBLE) THEN CAST(0.533 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(80.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(90.0 AS DOUBLE) THEN CAST(0.6 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(90.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(100.0 AS DOUBLE) THEN CAST(0.666 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(100.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(110.0 AS DOUBLE) THEN CAST(0.733 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(110.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(120.0 AS DOUBLE) THEN CAST(0.8 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(120.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(130.0 AS DOUBLE) THEN CAST(0.866 AS DOUBLE) WHEN (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) > CAST(130.0 AS DOUBLE) AND (CAST(2017.0 AS DOUBLE) - (CASE WHEN isnan(p.yearbuilt) THEN NULL ELSE p.yearbuilt END)) <= CAST(140.0 AS DOUBLE) THEN CAST(0.933 AS DOUBLE) END) AS age_bin,
       (CASE WHEN (CASE WHEN isnan(p.taxvaluedollarcnt) THEN NULL ELSE p.taxvaluedollarcnt END) <> 0 THEN (CASE WHEN isnan(p.taxamount) THEN NULL ELSE p.taxamount END) / (CASE WHEN isnan(p.taxvaluedollarcnt) THEN NULL ELSE p.taxvaluedollarcnt END) END) * CAST(100.0 AS DOUBLE) AS taxrate,
       ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) AS acres,
       (CASE WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(0.1 AS DOUBLE) THEN CAST(0.0 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.1 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(0.15 AS DOUBLE) THEN CAST(0.1 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.15 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(0.25 AS DOUBLE) THEN CAST(0.2 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.25 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(0.5 AS DOUBLE) THEN CAST(0.3 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(0.5 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(1.0 AS DOUBLE) THEN CAST(0.4 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(1.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(5.0 AS DOUBLE) THEN CAST(0.5 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(5.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(10.0 AS DOUBLE) THEN CAST(0.6 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(10.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(20.0 AS DOUBLE) THEN CAST(0.7 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(20.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(50.0 AS DOUBLE) THEN CAST(0.8 AS DOUBLE) WHEN ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) > CAST(50.0 AS DOUBLE) AND ((CASE WHEN isnan(p.lotsizesquarefeet) THEN NULL ELSE p.lotsizesquarefeet END) / CAST(43560.0 AS DOUBLE)) <= CAST(200.0 AS DOUBLE) THEN CAST(0.9 AS DOUBLE) END) AS acres_bin,
       (CASE WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(0.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(800.0 AS DOUBLE) THEN CAST(0.0 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(800.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(1000.0 AS DOUBLE) THEN CAST(0.1 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(1000.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(1250.0 AS DOUBLE) THEN CAST(0.2 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(1250.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(1500.0 AS DOUBLE) THEN CAST(0.3 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(1500.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(2000.0 AS DOUBLE) THEN CAST(0.4 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(2000.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(2500.0 AS DOUBLE) THEN CAST(0.5 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(2500.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(3000.0 AS DOUBLE) THEN CAST(0.6 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(3000.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(4000.0 AS DOUBLE) THEN CAST(0.7 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(4000.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(7000.0 AS DOUBLE) THEN CAST(0.8 AS DOUBLE) WHEN (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > CAST(7000.0 AS DOUBLE) AND (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) <= CAST(12000.0 AS DOUBLE) THEN CAST(0.9 AS DOUBLE) END) AS sqft_bin,
       (CASE WHEN (CASE WHEN isnan(p.bedroomcnt) THEN NULL ELSE p.bedroomcnt END) <> 0 THEN (CASE WHEN isnan(p.bathroomcnt) THEN NULL ELSE p.bathroomcnt END) / (CASE WHEN isnan(p.bedroomcnt) THEN NULL ELSE p.bedroomcnt END) END) AS bath_bed_ratio FROM parcels p)),
      m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
      w AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS a, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS b
              FROM m WHERE lo IS NOT NULL),
      e AS (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge FROM w, range(11) t(i)),
      bins AS (SELECT e1.i AS bin, e1.edge AS lo, e2.edge AS hi FROM e e1 JOIN e e2 ON e2.i = e1.i + 1)
 SELECT 'bath_bed_ratio' AS column_name, CAST(bin AS INTEGER) AS bin, lo, hi,
        (SELECT count(*) FROM v WHERE x >= bins.lo AND (x < bins.hi OR (bins.bin = 9 AND x <= bins.hi))) AS n
   FROM bins)
