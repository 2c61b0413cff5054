-- uses: indicator_triples
WITH yearly AS (
    SELECT alert_year, gdp_value AS y, CAST(count(DISTINCT reference) AS DOUBLE) AS a, favg(estimate) AS b
    FROM indicator_triples
    GROUP BY alert_year, country, gdp_value
    HAVING y IS NOT NULL AND b IS NOT NULL
), fits AS (
    SELECT alert_year, sum(a * a) * sum(b * b) - sum(a * b) ** 2 AS determinant,
           (sum(b * b) * sum(a * y) - sum(a * b) * sum(b * y)) / determinant AS coef_instances,
           (sum(a * a) * sum(b * y) - sum(a * b) * sum(a * y)) / determinant AS coef_smoke
    FROM yearly
    GROUP BY alert_year
    HAVING count(*) >= 3 AND determinant > 1e-12 * sum(a * a) * sum(b * b)
)
SELECT alert_year, count(*) AS observations, coef_instances, coef_smoke,
       1 - sum((y - coef_instances * a - coef_smoke * b) ** 2) / nullif(sum(y * y), 0) AS r_squared
FROM yearly LEFT JOIN fits USING (alert_year)
GROUP BY alert_year, coef_instances, coef_smoke
