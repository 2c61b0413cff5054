-- uses: reported_alerts, typed_gdp
SELECT country, gdp_year, gdp_value, count(DISTINCT reference) AS num_instances
FROM reported_alerts JOIN typed_gdp ON country = reporter AND gdp_year = alert_year
GROUP BY ALL
