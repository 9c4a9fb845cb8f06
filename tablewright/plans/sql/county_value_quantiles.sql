-- Per county, exact quartiles of assessed total value.
SELECT fips, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM (SELECT fips, (CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END) AS v FROM parcels WHERE fips IS NOT NULL) GROUP BY fips
