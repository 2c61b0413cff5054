-- uses: merge_notifications, merge_conflicts
WITH staged AS (
    SELECT reference, 'notification' AS kind FROM converted_notifications WHERE mergeable
    UNION ALL SELECT reference, 'hazard' FROM staged_hazards
    UNION ALL SELECT reference, 'country' FROM staged_countries
)
SELECT reference, coalesce(outcome, 'orphan') AS outcome,
       count(*) FILTER (kind = 'notification') AS notification_rows,
       count(*) FILTER (kind = 'hazard') AS hazard_rows,
       count(*) FILTER (kind = 'country') AS country_rows,
       w.stage_id AS winner_stage_id, c.versions IS NOT NULL AS has_conflict
FROM staged
LEFT JOIN merge_notifications USING (reference)
LEFT JOIN winning_versions w USING (reference)
LEFT JOIN merge_conflicts c USING (reference)
GROUP BY ALL
