-- Age, income and spending score scaled to the table's range.
SELECT m.*, (CAST(m.age AS DOUBLE) - s.lo_age) / (CASE WHEN s.hi_age = s.lo_age THEN 1.0::DOUBLE ELSE s.hi_age - s.lo_age END) AS age_scaled, (CAST(m.annual_income AS DOUBLE) - s.lo_annual_income) / (CASE WHEN s.hi_annual_income = s.lo_annual_income THEN 1.0::DOUBLE ELSE s.hi_annual_income - s.lo_annual_income END) AS annual_income_scaled, (CAST(m.spending_score AS DOUBLE) - s.lo_spending_score) / (CASE WHEN s.hi_spending_score = s.lo_spending_score THEN 1.0::DOUBLE ELSE s.hi_spending_score - s.lo_spending_score END) AS spending_score_scaled FROM mall_customers m, (SELECT CAST(min(age) AS DOUBLE) AS lo_age, CAST(max(age) AS DOUBLE) AS hi_age, CAST(min(annual_income) AS DOUBLE) AS lo_annual_income, CAST(max(annual_income) AS DOUBLE) AS hi_annual_income, CAST(min(spending_score) AS DOUBLE) AS lo_spending_score, CAST(max(spending_score) AS DOUBLE) AS hi_spending_score FROM mall_customers) s
