-- uses: origins
WITH reports AS (
    SELECT reference, origin, product_category, notification_date
    FROM notifications JOIN origins USING (reference)
    WHERE notification_date IS NOT NULL AND product_category <> ''
)
SELECT r.reference, r.origin, r.product_category, r.notification_date,
       count(*) FILTER (r.notification_date - e.notification_date <= 365) AS prior_alerts,
       CAST(min(r.notification_date - e.notification_date) AS INTEGER) AS days_since_previous
FROM reports r
LEFT JOIN reports e ON e.origin = r.origin AND e.product_category = r.product_category
                   AND e.notification_date < r.notification_date
GROUP BY r.reference, r.origin, r.product_category, r.notification_date
