WITH entries (list_name, choice, ord) AS (
    VALUES ('category', 'All', 0), ('hazard', 'All', 0)
    UNION SELECT 'category', notification_category, 1 FROM notifications
    UNION SELECT 'hazard', hazard_category, 1 FROM notification_hazards
)
SELECT *, CAST(row_number() OVER (PARTITION BY list_name ORDER BY ord, choice NULLS FIRST) AS INTEGER) AS place
FROM entries
