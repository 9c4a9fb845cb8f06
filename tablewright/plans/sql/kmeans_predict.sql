-- Nearest of four given centres and the distance to it, per shopper.
SELECT customer_id, CAST(CASE WHEN d0 <= d1 AND d0 <= d2 AND d0 <= d3 THEN 0 WHEN d1 <= d2 AND d1 <= d3 THEN 1 WHEN d2 <= d3 THEN 2 ELSE 3 END AS INTEGER) AS cluster, sqrt(least(d0, d1, d2, d3)) AS distance FROM (SELECT customer_id, CAST(((age - 25.0) * (age - 25.0) + (spending_score - 20.0) * (spending_score - 20.0)) AS DOUBLE) AS d0, CAST(((age - 25.0) * (age - 25.0) + (spending_score - 80.0) * (spending_score - 80.0)) AS DOUBLE) AS d1, CAST(((age - 45.0) * (age - 45.0) + (spending_score - 50.0) * (spending_score - 50.0)) AS DOUBLE) AS d2, CAST(((age - 55.0) * (age - 55.0) + (spending_score - 20.0) * (spending_score - 20.0)) AS DOUBLE) AS d3 FROM mall_customers)
