-- uses: origins
WITH RECURSIVE reports AS (
    SELECT DISTINCT reference, product, origin, substance, notification_date
    FROM notifications JOIN origins USING (reference) JOIN notification_hazards USING (reference)
    WHERE product <> '' AND substance <> ''
), links AS (
    SELECT DISTINCT a.reference, b.reference AS other
    FROM reports a JOIN reports b USING (product, origin, substance)
    WHERE abs(a.notification_date - b.notification_date) <= 14
), reachable (reference, other) AS (
    SELECT reference, reference FROM notifications
    UNION
    SELECT r.reference, l.other FROM reachable r JOIN links l ON l.reference = r.other
)
SELECT r.reference, min(r.other) AS incident, count(*) AS incident_size,
       min(n.notification_date) AS first_date, max(n.notification_date) AS last_date
FROM reachable r JOIN notifications n ON n.reference = r.other
GROUP BY r.reference
