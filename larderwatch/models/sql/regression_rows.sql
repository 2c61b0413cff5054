-- uses: alerts_smoking_gdp
-- The observations: y is explained by a and b.
SELECT country, gdp_value AS y, CAST(num_instances AS DOUBLE) AS a, perc_smoke AS b
FROM alerts_smoking_gdp
WHERE gdp_value IS NOT NULL AND perc_smoke IS NOT NULL
