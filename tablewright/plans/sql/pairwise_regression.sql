-- Least-squares line of every later measurement on every earlier one.
SELECT 'sepal_length' AS x_column, 'sepal_width' AS y_column, regr_slope(sepal_width, sepal_length) AS slope, regr_intercept(sepal_width, sepal_length) AS intercept, regr_r2(sepal_width, sepal_length) AS r2, regr_count(sepal_width, sepal_length) AS n FROM blooms
UNION ALL
SELECT 'sepal_length' AS x_column, 'petal_length' AS y_column, regr_slope(petal_length, sepal_length) AS slope, regr_intercept(petal_length, sepal_length) AS intercept, regr_r2(petal_length, sepal_length) AS r2, regr_count(petal_length, sepal_length) AS n FROM blooms
UNION ALL
SELECT 'sepal_length' AS x_column, 'petal_width' AS y_column, regr_slope(petal_width, sepal_length) AS slope, regr_intercept(petal_width, sepal_length) AS intercept, regr_r2(petal_width, sepal_length) AS r2, regr_count(petal_width, sepal_length) AS n FROM blooms
UNION ALL
SELECT 'sepal_width' AS x_column, 'petal_length' AS y_column, regr_slope(petal_length, sepal_width) AS slope, regr_intercept(petal_length, sepal_width) AS intercept, regr_r2(petal_length, sepal_width) AS r2, regr_count(petal_length, sepal_width) AS n FROM blooms
UNION ALL
SELECT 'sepal_width' AS x_column, 'petal_width' AS y_column, regr_slope(petal_width, sepal_width) AS slope, regr_intercept(petal_width, sepal_width) AS intercept, regr_r2(petal_width, sepal_width) AS r2, regr_count(petal_width, sepal_width) AS n FROM blooms
UNION ALL
SELECT 'petal_length' AS x_column, 'petal_width' AS y_column, regr_slope(petal_width, petal_length) AS slope, regr_intercept(petal_width, petal_length) AS intercept, regr_r2(petal_width, petal_length) AS r2, regr_count(petal_width, petal_length) AS n FROM blooms
