-- uses: opening_instances
SELECT dimension, name AS country, count(*) AS num_instances, count(DISTINCT reference) AS alerts,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, name) AS INTEGER) AS place
FROM opening_instances UNPIVOT (name FOR dimension IN (country, reported_by, origin, distribution))
GROUP BY dimension, name
