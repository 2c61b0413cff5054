WITH places AS (
    SELECT reference, flag_type, list_sort(list_distinct(list(country))) AS names
    FROM notification_countries
    GROUP BY reference, flag_type
), findings AS (
    SELECT reference,
           list_sort(list(DISTINCT {
               hazard_category: coalesce(hazard_category, ''), substance: coalesce(substance, '')
           })) AS pairs
    FROM notification_hazards
    GROUP BY reference
)
SELECT n.reference, notification_date, subject, product, coalesce(o.names, []) AS origins,
       coalesce(d.names, []) AS destinations, coalesce(f.pairs, []) AS hazards
FROM notifications n
LEFT JOIN places o ON o.reference = n.reference AND o.flag_type = 0
LEFT JOIN places d ON d.reference = n.reference AND d.flag_type = 1
LEFT JOIN findings f ON f.reference = n.reference
