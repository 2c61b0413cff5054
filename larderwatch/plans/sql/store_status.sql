SELECT count(*) AS notification_rows,
       (SELECT count(*) FROM notification_hazards) AS hazard_rows,
       (SELECT count(*) FROM notification_countries) AS country_rows,
       max(reference) AS max_reference, max(notification_date) AS high_water_mark,
       min(alert_year) AS first_year, max(alert_year) AS last_year,
       coalesce(list_sort(list_distinct(list(alert_year))), []) AS alert_years
FROM (SELECT *, CAST(year(notification_date) AS INTEGER) AS alert_year FROM notifications)
