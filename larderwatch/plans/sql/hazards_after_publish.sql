-- uses: merge_notifications, converted_hazards
-- The hazard table after a publish. Added rows have no id here, as theirs are a free choice.
SELECT *, false AS added
FROM notification_hazards
WHERE reference NOT IN (SELECT reference FROM staged_hazards)
UNION ALL
SELECT DISTINCT NULL, reference, substance, hazard_category, analytical_result, units, sampling_date, true
FROM converted_hazards
WHERE reference IN (SELECT reference FROM merge_notifications)
