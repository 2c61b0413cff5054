-- uses: regression_rows
WITH fits AS (
    SELECT held_out.country, sum(a * a) * sum(b * b) - sum(a * b) ** 2 AS determinant,
           (sum(b * b) * sum(a * y) - sum(a * b) * sum(b * y)) / determinant AS coef_instances,
           (sum(a * a) * sum(b * y) - sum(a * b) * sum(a * y)) / determinant AS coef_smoke
    FROM (SELECT DISTINCT country FROM regression_rows) held_out
    JOIN regression_rows other ON other.country <> held_out.country
    GROUP BY held_out.country
    HAVING count(*) >= 3 AND determinant > 1e-12 * sum(a * a) * sum(b * b)
)
SELECT country, count(*) AS observations, coef_instances, coef_smoke,
       avg(y - coef_instances * a - coef_smoke * b) AS mean_error,
       sqrt(avg((y - coef_instances * a - coef_smoke * b) ** 2)) AS rmse
FROM regression_rows LEFT JOIN fits USING (country)
GROUP BY country, coef_instances, coef_smoke
