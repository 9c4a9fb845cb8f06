-- Quartiles, whiskers and outlier counts of floor area, bedrooms and bathrooms.
SELECT 'calculatedfinishedsquarefeet' AS column_name, q1, median, q3,
       (SELECT min(v) FROM (SELECT (CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS v FROM parcels) WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT max(v) FROM (SELECT (CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS v FROM parcels) WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       (SELECT count(*) FROM (SELECT (CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END) AS v FROM parcels) WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
  FROM (SELECT quantile_cont((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END), 0.25) AS q1, quantile_cont((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END), 0.5) AS median, quantile_cont((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END), 0.75) AS q3 FROM parcels)
UNION ALL
SELECT 'bedroomcnt' AS column_name, q1, median, q3,
       (SELECT min(v) FROM (SELECT (CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS v FROM parcels) WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT max(v) FROM (SELECT (CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS v FROM parcels) WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       (SELECT count(*) FROM (SELECT (CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END) AS v FROM parcels) WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
  FROM (SELECT quantile_cont((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END), 0.25) AS q1, quantile_cont((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END), 0.5) AS median, quantile_cont((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END), 0.75) AS q3 FROM parcels)
UNION ALL
SELECT 'bathroomcnt' AS column_name, q1, median, q3,
       (SELECT min(v) FROM (SELECT (CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS v FROM parcels) WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT max(v) FROM (SELECT (CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS v FROM parcels) WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       (SELECT count(*) FROM (SELECT (CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END) AS v FROM parcels) WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
  FROM (SELECT quantile_cont((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END), 0.25) AS q1, quantile_cont((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END), 0.5) AS median, quantile_cont((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END), 0.75) AS q3 FROM parcels)
