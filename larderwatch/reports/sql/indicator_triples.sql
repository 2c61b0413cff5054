-- uses: reported_alerts, typed_gdp
-- Every combination of an alert, a GDP row and a tobacco estimate of one country and year.
SELECT reference, country, alert_year, gdp_value, if(isnan(data_value), NULL, data_value) AS estimate
FROM (SELECT reference, reporter AS country, alert_year FROM reported_alerts)
JOIN (SELECT country, gdp_year AS alert_year, gdp_value FROM typed_gdp) USING (country, alert_year)
JOIN (SELECT country, survey_year AS alert_year, data_value FROM youth_tobacco) USING (country, alert_year)
