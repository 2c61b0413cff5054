-- uses: alert_routes, reported_alerts
SELECT alert_year, origin, destination, count(*) AS alerts,
       count(*) FILTER (risk_decision = 'serious') AS serious_alerts,
       count(*) / sum(count(*)) OVER (PARTITION BY alert_year, destination) AS share_of_destination
FROM alert_routes JOIN reported_alerts USING (reference)
WHERE alert_year IS NOT NULL
GROUP BY alert_year, origin, destination
