WITH checked (table_name, key, orphan, lacks_value, too_long) AS (
    SELECT 'notifications', reference, NULL, reference IS NULL,
           length(reference) > 100 OR length(subject) > 500 OR length(distribution_status) > 1000
           OR greatest(length(notification_type), length(notification_category), length(notification_source),
                       length(notification_status), length(action_taken), length(notification_from),
                       length(product), length(product_category), length(risk_decision)) > 255
    FROM notifications
    UNION ALL
    SELECT 'staged_notifications', reference, NULL, reference IS NULL,
           greatest(length(reference), length(notification_date), length(last_update)) > 100
           OR length(subject) > 500 OR length(distribution_status) > 1000
           OR greatest(length(notification_type), length(notification_category), length(notification_source),
                       length(notification_status), length(action_taken), length(notification_from),
                       length(product), length(product_category), length(risk_decision)) > 255
    FROM staged_notifications
    UNION ALL
    SELECT 'notification_hazards', CAST(hazard_id AS VARCHAR), reference NOT IN (SELECT reference FROM notifications),
           reference IS NULL OR hazard_id IS NULL,
           length(reference) > 100
           OR greatest(length(substance), length(hazard_category), length(analytical_result), length(units)) > 255
    FROM notification_hazards
    UNION ALL
    SELECT 'notification_countries', CAST(flag_id AS VARCHAR), reference NOT IN (SELECT reference FROM notifications),
           reference IS NULL OR flag_id IS NULL OR flag_type IS NULL, length(reference) > 100 OR length(country) > 255
    FROM notification_countries
    UNION ALL
    SELECT 'staged_hazards', NULL,
           reference NOT IN (SELECT reference FROM notifications UNION SELECT reference FROM staged_notifications),
           reference IS NULL,
           length(reference) > 100 OR length(sampling_date) > 10
           OR greatest(length(substance), length(hazard_category), length(analytical_result), length(units)) > 255
    FROM staged_hazards
    UNION ALL
    SELECT 'staged_countries', NULL,
           reference NOT IN (SELECT reference FROM notifications UNION SELECT reference FROM staged_notifications),
           reference IS NULL OR flag_type IS NULL, greatest(length(reference), length(country)) > 255
    FROM staged_countries
), described (table_name, has_key, has_parent) AS (
    VALUES ('notifications', true, false), ('staged_notifications', true, false),
           ('notification_hazards', true, true), ('notification_countries', true, true),
           ('staged_hazards', false, true), ('staged_countries', false, true)
), totals AS (
    SELECT d.table_name, count(c.table_name) AS rows_checked,
           CASE WHEN has_key THEN count(key) - count(DISTINCT key) END AS duplicate_key,
           CASE WHEN has_parent THEN count(*) FILTER (c.orphan) END AS orphan,
           count(*) FILTER (lacks_value) AS null_required, count(*) FILTER (c.too_long) AS too_long
    FROM described d LEFT JOIN checked c USING (table_name)
    GROUP BY d.table_name, has_key, has_parent
)
SELECT check_name, table_name, rows_checked, violations
FROM totals UNPIVOT (violations FOR check_name IN (duplicate_key, orphan, null_required, too_long))
