-- uses: instances
SELECT dimension, notification_category, hazard_category, alert_year, name AS country, count(*) AS num_instances
FROM instances UNPIVOT (name FOR dimension IN (country, reported_by, origin, distribution))
WHERE alert_year IS NOT NULL
GROUP BY dimension, alert_year, name, CUBE (notification_category, hazard_category)
HAVING (notification_category IS NOT NULL OR grouping(notification_category) = 1)
   AND (hazard_category IS NOT NULL OR grouping(hazard_category) = 1)
