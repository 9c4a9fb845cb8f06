-- Summed squared distance of shoppers to the nearest given centre.
SELECT count(*) AS n, sum(least(d0, d1, d2, d3)) AS inertia FROM (SELECT CAST(((age - 25.0) * (age - 25.0) + (spending_score - 20.0) * (spending_score - 20.0)) AS DOUBLE) AS d0, CAST(((age - 25.0) * (age - 25.0) + (spending_score - 80.0) * (spending_score - 80.0)) AS DOUBLE) AS d1, CAST(((age - 45.0) * (age - 45.0) + (spending_score - 50.0) * (spending_score - 50.0)) AS DOUBLE) AS d2, CAST(((age - 55.0) * (age - 55.0) + (spending_score - 20.0) * (spending_score - 20.0)) AS DOUBLE) AS d3 FROM mall_customers)
