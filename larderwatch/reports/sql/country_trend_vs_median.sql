-- uses: opening_instances
SELECT country, alert_year, count(*) AS num_instances, median(count(*)) OVER (PARTITION BY alert_year) AS year_median,
       any_value(year_total) AS year_total
FROM (SELECT *, count(*) OVER (PARTITION BY alert_year) AS year_total FROM opening_instances)
WHERE country IS NOT NULL
GROUP BY country, alert_year
