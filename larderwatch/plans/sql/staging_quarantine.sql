-- uses: converted_notifications, converted_hazards, merge_notifications
WITH problems (table_name, reference, batch_id, problem) AS (
    SELECT 'staged_notifications', reference, batch_id, 'short_reference'
    FROM converted_notifications WHERE NOT mergeable
    UNION ALL
    SELECT 'staged_notifications', reference, batch_id, 'bad_notification_date'
    FROM converted_notifications WHERE raw_notification_date IS NOT NULL AND notification_date IS NULL
    UNION ALL
    SELECT 'staged_notifications', reference, batch_id, 'bad_last_update'
    FROM converted_notifications WHERE raw_last_update IS NOT NULL AND last_update IS NULL
    UNION ALL
    SELECT 'staged_hazards', reference, batch_id, 'bad_sampling_date'
    FROM converted_hazards WHERE raw_sampling_date IS NOT NULL AND sampling_date IS NULL
    UNION ALL
    SELECT 'staged_hazards', reference, batch_id, 'orphan'
    FROM staged_hazards ANTI JOIN merge_notifications USING (reference)
    UNION ALL
    SELECT 'staged_countries', reference, batch_id, 'orphan'
    FROM staged_countries ANTI JOIN merge_notifications USING (reference)
)
SELECT table_name, reference, problem, count(*) AS row_count,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM problems
GROUP BY ALL
