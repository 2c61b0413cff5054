WITH parents AS (
    SELECT reference, nullif(notification_date, '1900-01-01') AS notification_date,
           nullif(last_update, '1900-01-01') AS last_update,
           len(list_filter([n.notification_date, n.last_update], lambda day: day = '1900-01-01')) AS blanked
    FROM notifications n
), hazards AS (
    SELECT reference, count(*) AS before, count(*) FILTER (sampling_date = '1900-01-01') AS blanked,
           count(DISTINCT (substance, hazard_category, analytical_result, units, nullif(sampling_date, '1900-01-01')))
               AS different
    FROM notification_hazards GROUP BY reference
), countries AS (
    SELECT reference, count(*) AS before, count(DISTINCT (country, flag_type)) AS different
    FROM notification_countries GROUP BY reference
)
SELECT reference, coalesce(p.blanked + coalesce(h.blanked, 0), 0) AS dates_blanked, notification_date, last_update,
       if(p.blanked IS NULL, 0, coalesce(h.different, 0)) AS hazard_rows,
       if(p.blanked IS NULL, 0, coalesce(c.different, 0)) AS country_rows,
       coalesce(h.before, 0) - hazard_rows AS hazards_removed,
       coalesce(c.before, 0) - country_rows AS countries_removed
FROM parents p FULL JOIN hazards h USING (reference) FULL JOIN countries c USING (reference)
