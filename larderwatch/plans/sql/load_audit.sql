WITH staged AS (
    SELECT 'staged_notifications' AS table_name, batch_id, reference FROM staged_notifications
    UNION ALL SELECT 'staged_hazards', batch_id, reference FROM staged_hazards
    UNION ALL SELECT 'staged_countries', batch_id, reference FROM staged_countries
), cells AS (
    SELECT unnest(['staged_notifications', 'staged_hazards', 'staged_countries']) AS table_name, batch_id
    FROM (SELECT DISTINCT batch_id FROM staged)
), arrivals AS (
    SELECT table_name, min(batch_id) AS batch_id, reference NOT IN (SELECT reference FROM notifications) AS unpublished
    FROM staged
    GROUP BY table_name, reference
)
SELECT c.table_name, c.batch_id,
       count(*) FILTER (s.batch_id < c.batch_id) AS rows_before,
       count(*) FILTER (s.batch_id = c.batch_id) AS rows_added,
       count(*) FILTER (s.batch_id <= c.batch_id) AS rows_after,
       (SELECT count(*) FROM arrivals a WHERE a.table_name = c.table_name AND a.batch_id = c.batch_id)
           AS new_references,
       (SELECT count(*) FROM arrivals a WHERE a.table_name = c.table_name AND a.batch_id = c.batch_id AND unpublished)
           AS unpublished_references
FROM cells c LEFT JOIN staged s USING (table_name)
GROUP BY c.table_name, c.batch_id
