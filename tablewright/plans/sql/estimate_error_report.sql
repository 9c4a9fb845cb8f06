WITH latest AS (
    SELECT parcelid, logerror FROM parcel_sales
    QUALIFY row_number() OVER (PARTITION BY parcelid ORDER BY transactiondate DESC NULLS FIRST, id DESC) = 1
), homes AS (
    SELECT logerror, fips, 2017 - yearbuilt AS age, CASE WHEN NOT isnan(lotsizesquarefeet) THEN lotsizesquarefeet / 43560 END AS acres, calculatedfinishedsquarefeet AS sqft
    FROM latest JOIN parcels USING (parcelid)
    WHERE propertylandusetypeid = 261 AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
), binned AS (
    SELECT 'fips' AS feature, fips::DOUBLE AS value, logerror FROM homes
    UNION ALL SELECT 'age', (CASE WHEN age > 0 AND age <= 5 THEN 0 WHEN age > 5 AND age <= 10 THEN 5 WHEN age > 10 AND age <= 20 THEN 10 WHEN age > 20 AND age <= 30 THEN 20 WHEN age > 30 AND age <= 40 THEN 30 WHEN age > 40 AND age <= 50 THEN 40 WHEN age > 50 AND age <= 60 THEN 50 WHEN age > 60 AND age <= 70 THEN 60 WHEN age > 70 AND age <= 80 THEN 70 WHEN age > 80 AND age <= 90 THEN 80 WHEN age > 90 AND age <= 100 THEN 90 WHEN age > 100 AND age <= 110 THEN 100 WHEN age > 110 AND age <= 120 THEN 110 WHEN age > 120 AND age <= 130 THEN 120 WHEN age > 130 AND age <= 140 THEN 130 END)::DOUBLE, logerror FROM homes
    UNION ALL SELECT 'acres', (CASE WHEN acres > 0 AND acres <= 0.1 THEN 0 WHEN acres > 0.1 AND acres <= 0.15 THEN 0.1 WHEN acres > 0.15 AND acres <= 0.25 THEN 0.15 WHEN acres > 0.25 AND acres <= 0.5 THEN 0.25 WHEN acres > 0.5 AND acres <= 1 THEN 0.5 WHEN acres > 1 AND acres <= 5 THEN 1 WHEN acres > 5 AND acres <= 10 THEN 5 WHEN acres > 10 AND acres <= 20 THEN 10 WHEN acres > 20 AND acres <= 50 THEN 20 WHEN acres > 50 AND acres <= 200 THEN 50 END)::DOUBLE, logerror FROM homes
    UNION ALL SELECT 'sqft', (CASE WHEN sqft > 0 AND sqft <= 800 THEN 0 WHEN sqft > 800 AND sqft <= 1000 THEN 800 WHEN sqft > 1000 AND sqft <= 1250 THEN 1000 WHEN sqft > 1250 AND sqft <= 1500 THEN 1250 WHEN sqft > 1500 AND sqft <= 2000 THEN 1500 WHEN sqft > 2000 AND sqft <= 2500 THEN 2000 WHEN sqft > 2500 AND sqft <= 3000 THEN 2500 WHEN sqft > 3000 AND sqft <= 4000 THEN 3000 WHEN sqft > 4000 AND sqft <= 7000 THEN 4000 WHEN sqft > 7000 AND sqft <= 12000 THEN 7000 END)::DOUBLE, logerror FROM homes
)
SELECT feature, value, count(*) AS n, avg(logerror) AS mean_logerror, avg(abs(logerror)) AS mean_abs_logerror
FROM binned GROUP BY feature, value
