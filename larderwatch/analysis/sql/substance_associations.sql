WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY substance) AS alerts
    FROM (SELECT DISTINCT reference, substance FROM notification_hazards WHERE substance <> '')
)
SELECT a.substance, b.substance AS companion, count(*) AS alerts_together, count(*) / a.alerts AS confidence,
       count(*) / a.alerts / (b.alerts / (SELECT count(DISTINCT reference) FROM items)) AS lift
FROM items a JOIN items b ON a.reference = b.reference AND a.substance <> b.substance
GROUP BY a.substance, b.substance, a.alerts, b.alerts
HAVING count(*) >= 2
