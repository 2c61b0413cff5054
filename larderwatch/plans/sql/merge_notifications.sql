-- uses: winning_versions
SELECT * EXCLUDE (stage_id),
       CASE WHEN reference IN (SELECT reference FROM notifications) THEN 'updated' ELSE 'inserted' END AS outcome
FROM winning_versions
UNION ALL
SELECT *, 'kept' FROM notifications WHERE reference NOT IN (SELECT reference FROM winning_versions)
