-- uses: alerts_smoking_gdp
SELECT country, count(*) AS mart_rows, avg(m.gdp_value) AS gdp_value, avg(m.num_instances) AS num_instances,
       avg(m.perc_smoke) AS perc_smoke, log10(avg(m.num_instances)) AS log_instances
FROM alerts_smoking_gdp m
GROUP BY country
