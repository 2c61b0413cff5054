-- uses: instances
SELECT * EXCLUDE (reference), CAST(1 AS BIGINT) AS num_instances FROM instances
