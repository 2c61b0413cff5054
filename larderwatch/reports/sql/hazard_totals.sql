-- uses: opening_instances
SELECT hazard_category, count(*) AS num_instances, count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, hazard_category) AS INTEGER) AS place
FROM opening_instances
WHERE hazard_category IS NOT NULL
GROUP BY hazard_category
