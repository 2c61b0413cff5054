-- uses: origins
WITH monthly AS (
    SELECT origin, hazard_category, CAST(date_trunc('month', notification_date) AS DATE) AS month_start,
           count(DISTINCT reference) AS alerts
    FROM notifications JOIN origins USING (reference) JOIN notification_hazards USING (reference)
    WHERE notification_date IS NOT NULL AND hazard_category <> ''
    GROUP BY ALL
)
SELECT m.origin, m.hazard_category, m.month_start, m.alerts, coalesce(sum(e.alerts), 0) / 12 AS baseline,
       m.alerts >= 5 AND 12 * m.alerts > 3 * coalesce(sum(e.alerts), 0) AS spike
FROM monthly m
LEFT JOIN monthly e ON e.origin = m.origin AND e.hazard_category = m.hazard_category
                   AND date_diff('month', e.month_start, m.month_start) BETWEEN 1 AND 12
GROUP BY m.origin, m.hazard_category, m.month_start, m.alerts
