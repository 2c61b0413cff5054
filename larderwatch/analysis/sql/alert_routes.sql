-- uses: origins
SELECT DISTINCT reference, origin, country AS destination
FROM origins JOIN notification_countries USING (reference)
WHERE flag_type = 1 AND country NOT IN ('', origin)
