-- Standardised measurements returned to centimetres.
SELECT b.obs_id, b.species, ((b.sepal_length - s.m_sepal_length) / s.s_sepal_length) * s.s_sepal_length + s.m_sepal_length AS sepal_length, ((b.sepal_width - s.m_sepal_width) / s.s_sepal_width) * s.s_sepal_width + s.m_sepal_width AS sepal_width, ((b.petal_length - s.m_petal_length) / s.s_petal_length) * s.s_petal_length + s.m_petal_length AS petal_length, ((b.petal_width - s.m_petal_width) / s.s_petal_width) * s.s_petal_width + s.m_petal_width AS petal_width FROM blooms b, (SELECT avg(sepal_length) AS m_sepal_length, CASE WHEN stddev_pop(sepal_length) = 0 THEN 1.0::DOUBLE ELSE stddev_pop(sepal_length) END AS s_sepal_length, avg(sepal_width) AS m_sepal_width, CASE WHEN stddev_pop(sepal_width) = 0 THEN 1.0::DOUBLE ELSE stddev_pop(sepal_width) END AS s_sepal_width, avg(petal_length) AS m_petal_length, CASE WHEN stddev_pop(petal_length) = 0 THEN 1.0::DOUBLE ELSE stddev_pop(petal_length) END AS s_petal_length, avg(petal_width) AS m_petal_width, CASE WHEN stddev_pop(petal_width) = 0 THEN 1.0::DOUBLE ELSE stddev_pop(petal_width) END AS s_petal_width FROM blooms) s
