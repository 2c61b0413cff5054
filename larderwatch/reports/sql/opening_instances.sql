-- uses: instances
SELECT * FROM instances WHERE alert_year > (SELECT min(alert_year) FROM instances)
