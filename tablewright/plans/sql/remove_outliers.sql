-- Parcels left after removing 1.5-IQR outliers column by column, refitting each time.
WITH s0 AS (SELECT * FROM parcels),
f1 AS (SELECT quantile_cont((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END), 0.25) AS q1, quantile_cont((CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END), 0.75) AS q3 FROM s0),
s1 AS (SELECT s0.* FROM s0, f1 WHERE calculatedfinishedsquarefeet > q1 - 1.5 * (q3 - q1) AND calculatedfinishedsquarefeet < q3 + 1.5 * (q3 - q1) AND NOT isnan(calculatedfinishedsquarefeet)),
f2 AS (SELECT quantile_cont((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END), 0.25) AS q1, quantile_cont((CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END), 0.75) AS q3 FROM s1),
s2 AS (SELECT s1.* FROM s1, f2 WHERE bedroomcnt > q1 - 1.5 * (q3 - q1) AND bedroomcnt < q3 + 1.5 * (q3 - q1) AND NOT isnan(bedroomcnt)),
f3 AS (SELECT quantile_cont((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END), 0.25) AS q1, quantile_cont((CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END), 0.75) AS q3 FROM s2),
s3 AS (SELECT s2.* FROM s2, f3 WHERE bathroomcnt > q1 - 1.5 * (q3 - q1) AND bathroomcnt < q3 + 1.5 * (q3 - q1) AND NOT isnan(bathroomcnt))
SELECT * FROM s3
