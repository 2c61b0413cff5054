-- uses: instances
SELECT origin AS country, count(*) AS num_instances
FROM instances
WHERE alert_year BETWEEN 2006 AND 2019 AND notification_category = 'alert' AND hazard_category = 'pesticide traces'
  AND origin IS NOT NULL
GROUP BY origin
