-- Full rows delivered more than once.
SELECT sepal_length, sepal_width, petal_length, petal_width, species, count(*) AS copies
FROM specimens GROUP BY ALL HAVING count(*) > 1
