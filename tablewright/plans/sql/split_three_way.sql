-- Shoppers split 56/24/20 in the order of md5('123:' || customer_id).
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY md5('123:' || CAST(customer_id AS VARCHAR))) - 1 AS rk, count(*) OVER () AS n
    FROM mall_customers),
c AS (SELECT *, CAST(ceil(0.2::DOUBLE * n) AS BIGINT) AS n_test FROM r),
d AS (SELECT *, CAST(ceil(0.3::DOUBLE * (n - n_test)) AS BIGINT) AS n_validate FROM c)
SELECT customer_id, gender, age, annual_income, spending_score,
       CASE WHEN rk < n_test THEN 'test' WHEN rk < n_test + n_validate THEN 'validate' ELSE 'train' END AS split
  FROM d
