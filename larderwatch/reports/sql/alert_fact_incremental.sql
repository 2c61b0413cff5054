-- uses: instances, merged_reported_alerts, countries_after_publish, hazards_after_publish
WITH rebuilt AS (
    SELECT DISTINCT reference, alert_year, reporter, coalesce(country, reporter) AS shown,
           if(flag_type = 0, country, NULL) AS origin, if(flag_type = 1, country, NULL) AS distribution, hazard_category
    FROM merged_reported_alerts
    LEFT JOIN countries_after_publish USING (reference)
    LEFT JOIN hazards_after_publish USING (reference)
)
SELECT alert_year, reported_by, count(*) FILTER (side = -1) AS instances_before,
       count(*) FILTER (side = 1) AS instances_after, CAST(sum(side) AS BIGINT) AS net_change
FROM (SELECT alert_year, reported_by, -1 AS side FROM instances UNION ALL SELECT alert_year, reporter, 1 FROM rebuilt)
GROUP BY ALL
