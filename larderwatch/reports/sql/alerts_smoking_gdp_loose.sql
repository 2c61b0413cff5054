-- uses: reported_alerts, typed_gdp
WITH spellings AS (
    SELECT lower(rtrim(country, ' ')) AS folded, country AS spelling FROM typed_gdp GROUP BY country
    QUALIFY row_number() OVER (PARTITION BY folded ORDER BY count(*) DESC, country) = 1
)
SELECT spelling AS country, gdp_value, count(DISTINCT reference) AS num_instances,
       favg(data_value) FILTER (NOT isnan(data_value)) AS perc_smoke
FROM reported_alerts
JOIN spellings ON folded = lower(rtrim(reporter, ' '))
JOIN typed_gdp g ON gdp_year = alert_year AND lower(rtrim(g.country, ' ')) = folded
JOIN youth_tobacco t ON survey_year = alert_year AND lower(rtrim(t.country, ' ')) = folded
GROUP BY 1, 2
