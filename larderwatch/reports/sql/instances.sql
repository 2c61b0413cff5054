-- uses: reported_alerts
SELECT DISTINCT reference, coalesce(c.country, reporter) AS country,
       if(flag_type = 0, c.country, NULL) AS origin, if(flag_type = 1, c.country, NULL) AS distribution,
       reporter AS reported_by, alert_year, notification_category, hazard_category, product_category
FROM reported_alerts
LEFT JOIN notification_countries c USING (reference)
LEFT JOIN notification_hazards USING (reference)
