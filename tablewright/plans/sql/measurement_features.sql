-- Measurements with sepal and petal areas.
SELECT obs_id, sepal_length, sepal_width, petal_length, petal_width, species, sepal_length * sepal_width AS sepal_area, petal_length * petal_width AS petal_area FROM blooms
