-- uses: typed_gdp
WITH delivered (table_name, country, year, value) AS (
    SELECT 'country_gdp', coalesce(country, ''), gdp_year, gdp_value FROM typed_gdp
    UNION ALL SELECT 'youth_tobacco', coalesce(country, ''), survey_year, data_value FROM youth_tobacco
), screened AS (
    SELECT *, CASE WHEN country = '' THEN 'no_country' WHEN year IS NULL THEN 'bad_year'
                   WHEN value IS NULL OR isnan(value) THEN 'bad_value' ELSE 'loaded' END AS verdict
    FROM delivered
)
SELECT table_name, country, verdict, count(*) AS row_count, min(year) FILTER (verdict = 'loaded') AS first_year,
       max(year) FILTER (verdict = 'loaded') AS last_year, avg(value) FILTER (verdict = 'loaded') AS mean_value
FROM screened
GROUP BY table_name, country, verdict
