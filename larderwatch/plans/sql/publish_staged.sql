-- uses: merge_notifications, countries_after_publish, hazards_after_publish
SELECT reference, subject, notification_date, last_update, risk_decision, outcome,
       (SELECT count(*) FROM hazards_after_publish h WHERE h.reference = n.reference) AS hazard_rows,
       (SELECT count(*) FROM countries_after_publish c WHERE c.reference = n.reference AND flag_type = 0)
           AS origin_rows,
       (SELECT count(*) FROM countries_after_publish c WHERE c.reference = n.reference AND flag_type = 1)
           AS distribution_rows
FROM merge_notifications n
