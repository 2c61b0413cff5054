-- 1, 2, 5, 10, 20, 50, ...
SELECT step * pow(10, power) AS width FROM (VALUES (1), (2), (5)) AS steps (step), range(40) AS powers (power)
