-- Every staged notification row with real dates beside the raw ones.
WITH texts AS (
    SELECT notification_date AS text FROM staged_notifications UNION SELECT last_update FROM staged_notifications
), dates AS (
    SELECT text, CAST(try_strptime(trim(text, ' '), '%d/%m/%Y') AS DATE) AS day
    FROM texts
    WHERE regexp_full_match(text, ' *\d{1,2}/\d{1,2}/\d{4} *') AND NOT contains(text, '0000')
)
SELECT s.* REPLACE (raised.day AS notification_date, updated.day AS last_update),
       s.notification_date AS raw_notification_date, s.last_update AS raw_last_update,
       length(rtrim(s.reference, ' ')) >= 2 AS mergeable
FROM staged_notifications s
LEFT JOIN dates raised ON raised.text = s.notification_date
LEFT JOIN dates updated ON updated.text = s.last_update
