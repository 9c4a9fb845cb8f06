-- Shoppers per gender on a ten-by-ten age by spending-score grid.
SELECT gender, age_bin, score_bin, count(*) AS n FROM (SELECT m.gender, (SELECT CAST(sum(CASE WHEN e.i BETWEEN 1 AND 9 AND e.edge <= m.age THEN 1 ELSE 0 END) AS INTEGER)
        FROM (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge
                FROM (SELECT CASE WHEN max(age) = min(age) THEN min(age) - 0.5 ELSE CAST(min(age) AS DOUBLE) END AS a,
                             CASE WHEN max(age) = min(age) THEN max(age) + 0.5 ELSE CAST(max(age) AS DOUBLE) END AS b
                        FROM mall_customers), range(11) t(i)) e) AS age_bin, (SELECT CAST(sum(CASE WHEN e.i BETWEEN 1 AND 9 AND e.edge <= m.spending_score THEN 1 ELSE 0 END) AS INTEGER)
        FROM (SELECT i, CASE WHEN i = 10 THEN b ELSE a + i * ((b - a) / 10) END AS edge
                FROM (SELECT CASE WHEN max(spending_score) = min(spending_score) THEN min(spending_score) - 0.5 ELSE CAST(min(spending_score) AS DOUBLE) END AS a,
                             CASE WHEN max(spending_score) = min(spending_score) THEN max(spending_score) + 0.5 ELSE CAST(max(spending_score) AS DOUBLE) END AS b
                        FROM mall_customers), range(11) t(i)) e) AS score_bin FROM mall_customers m) GROUP BY gender, age_bin, score_bin
