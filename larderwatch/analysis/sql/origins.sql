-- Each reference's distinct, non-empty origins.
SELECT DISTINCT reference, country AS origin FROM notification_countries WHERE flag_type = 0 AND country <> ''
