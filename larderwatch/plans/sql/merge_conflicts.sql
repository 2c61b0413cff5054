-- uses: converted_notifications, winning_versions
WITH versions AS (
    SELECT DISTINCT * EXCLUDE (stage_id, batch_id, raw_notification_date, raw_last_update, mergeable)
    FROM converted_notifications
    WHERE mergeable
), cells AS (
    SELECT DISTINCT *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM versions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (reference))))
), differences AS (
    SELECT reference, string_agg(column_name, ',' ORDER BY column_name) AS differing_columns
    FROM (SELECT reference, column_name FROM cells GROUP BY ALL HAVING count(*) > 1)
    GROUP BY reference
)
SELECT d.reference,
       (SELECT count(*) FROM staged_notifications s WHERE s.reference = d.reference) AS staged_rows,
       (SELECT count(*) FROM versions v WHERE v.reference = d.reference) AS versions,
       (SELECT count(DISTINCT batch_id) FROM staged_notifications s WHERE s.reference = d.reference) AS batches,
       d.differing_columns, w.stage_id AS winner_stage_id
FROM differences d
JOIN winning_versions w USING (reference)
