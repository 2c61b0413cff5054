-- uses: merge_notifications
-- The notifications after a merge, with their reporting country and year.
SELECT *, CAST(year(notification_date) AS INTEGER) AS alert_year,
       CASE WHEN regexp_matches(notification_from, '^[^(]+\(')
            THEN regexp_extract(notification_from, '^([^(]*)[^(]\(', 1)
       END AS reporter
FROM merge_notifications
