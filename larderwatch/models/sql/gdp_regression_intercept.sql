-- uses: regression_rows
WITH slopes AS (
    SELECT var_pop(a) * var_pop(b) - covar_pop(a, b) ** 2 AS determinant,
           (var_pop(b) * covar_pop(a, y) - covar_pop(a, b) * covar_pop(b, y)) / determinant AS coef_instances,
           (var_pop(a) * covar_pop(b, y) - covar_pop(a, b) * covar_pop(a, y)) / determinant AS coef_smoke,
           avg(y) - coef_instances * avg(a) - coef_smoke * avg(b) AS intercept
    FROM regression_rows
    HAVING count(*) >= 4 AND determinant > 1e-12 * var_pop(a) * var_pop(b)
), scored AS (
    SELECT *, intercept + coef_instances * a + coef_smoke * b AS predicted FROM regression_rows, slopes
)
SELECT country, y AS gdp_value, predicted, y - predicted AS residual, intercept, coef_instances, coef_smoke,
       1 - avg((y - predicted) ** 2) OVER () / nullif(var_pop(y) OVER (), 0) AS r_squared
FROM scored
