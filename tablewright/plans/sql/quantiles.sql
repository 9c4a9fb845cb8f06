-- Exact quartiles of floor area, bedrooms and bathrooms.
SELECT 'calculatedfinishedsquarefeet' AS column_name, CAST(0.25 AS DOUBLE) AS p, quantile_cont((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END), 0.25) AS value FROM parcels
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name, CAST(0.5 AS DOUBLE) AS p, quantile_cont((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END), 0.5) AS value FROM parcels
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name, CAST(0.75 AS DOUBLE) AS p, quantile_cont((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END), 0.75) AS value FROM parcels
UNION ALL
SELECT 'bedroomcnt' AS column_name, CAST(0.25 AS DOUBLE) AS p, quantile_cont((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END), 0.25) AS value FROM parcels
UNION ALL
SELECT 'bedroomcnt' AS column_name, CAST(0.5 AS DOUBLE) AS p, quantile_cont((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END), 0.5) AS value FROM parcels
UNION ALL
SELECT 'bedroomcnt' AS column_name, CAST(0.75 AS DOUBLE) AS p, quantile_cont((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END), 0.75) AS value FROM parcels
UNION ALL
SELECT 'bathroomcnt' AS column_name, CAST(0.25 AS DOUBLE) AS p, quantile_cont((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END), 0.25) AS value FROM parcels
UNION ALL
SELECT 'bathroomcnt' AS column_name, CAST(0.5 AS DOUBLE) AS p, quantile_cont((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END), 0.5) AS value FROM parcels
UNION ALL
SELECT 'bathroomcnt' AS column_name, CAST(0.75 AS DOUBLE) AS p, quantile_cont((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END), 0.75) AS value FROM parcels
