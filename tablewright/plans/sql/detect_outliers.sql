-- Parcels outside a 1.5-IQR fence, once per offending column.
SELECT p.*, 'calculatedfinishedsquarefeet' AS outlier_column
  FROM parcels p, (SELECT quantile_cont((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END), 0.25) AS q1, quantile_cont((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END), 0.75) AS q3 FROM parcels) f
 WHERE (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) < q1 - 1.5 * (q3 - q1) OR (CASE WHEN isnan(p.calculatedfinishedsquarefeet) THEN NULL ELSE p.calculatedfinishedsquarefeet END) > q3 + 1.5 * (q3 - q1)
UNION ALL
SELECT p.*, 'bedroomcnt' AS outlier_column
  FROM parcels p, (SELECT quantile_cont((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END), 0.25) AS q1, quantile_cont((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END), 0.75) AS q3 FROM parcels) f
 WHERE (CASE WHEN isnan(p.bedroomcnt) THEN NULL ELSE p.bedroomcnt END) < q1 - 1.5 * (q3 - q1) OR (CASE WHEN isnan(p.bedroomcnt) THEN NULL ELSE p.bedroomcnt END) > q3 + 1.5 * (q3 - q1)
UNION ALL
SELECT p.*, 'bathroomcnt' AS outlier_column
  FROM parcels p, (SELECT quantile_cont((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END), 0.25) AS q1, quantile_cont((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END), 0.75) AS q3 FROM parcels) f
 WHERE (CASE WHEN isnan(p.bathroomcnt) THEN NULL ELSE p.bathroomcnt END) < q1 - 1.5 * (q3 - q1) OR (CASE WHEN isnan(p.bathroomcnt) THEN NULL ELSE p.bathroomcnt END) > q3 + 1.5 * (q3 - q1)
