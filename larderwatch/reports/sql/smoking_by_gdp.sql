-- uses: typed_gdp
SELECT survey_year, country, gdp_value, avg(data_value) FILTER (NOT isnan(data_value)) AS perc_smoke
FROM youth_tobacco JOIN typed_gdp USING (country)
WHERE survey_year = gdp_year AND indicator_name = 'Percentage of youth who currently smoke cigarettes'
GROUP BY ALL
