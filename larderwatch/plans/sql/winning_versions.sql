-- uses: converted_notifications
SELECT * EXCLUDE (batch_id, raw_notification_date, raw_last_update, mergeable)
FROM converted_notifications
WHERE mergeable
QUALIFY row_number() OVER (PARTITION BY reference ORDER BY last_update DESC NULLS LAST, stage_id DESC) = 1
