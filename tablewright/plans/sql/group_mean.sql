-- Mean age, income and spending score per exact gender value.
SELECT gender, avg(age) AS age, avg(annual_income) AS annual_income, avg(spending_score) AS spending_score, count(*) AS n FROM mall_customers WHERE gender IS NOT NULL GROUP BY gender
