-- uses: merge_notifications
-- The country table after a publish. Added rows have no id here, as theirs are a free choice.
SELECT *, false AS added
FROM notification_countries
WHERE reference NOT IN (SELECT reference FROM staged_countries)
UNION ALL
SELECT NULL, reference, country, CAST(flag_type <> 0 AS INTEGER), true
FROM staged_countries
WHERE reference IN (SELECT reference FROM merge_notifications)
