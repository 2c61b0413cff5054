WITH results AS (
    SELECT substance, coalesce(units, '') AS units,
           CASE WHEN regexp_full_match(analytical_result, ' *\d+([.,]\d+)? *')
                THEN CAST(replace(analytical_result, ',', '.') AS DOUBLE)
           END AS level,
           coalesce(left(ltrim(analytical_result, ' '), 1) IN ('<', '>'), false) AS censored
    FROM notification_hazards
    WHERE substance <> ''
)
SELECT substance, units, count(level) AS measured_rows, count(*) FILTER (censored) AS censored_rows,
       count(*) FILTER (level IS NULL AND NOT censored) AS other_rows, quantile_cont(level, 0.5) AS median_level,
       quantile_cont(level, 0.95) AS p95_level, max(level) AS max_level
FROM results
GROUP BY substance, units
