-- uses: opening_instances
WITH counts AS (
    SELECT product_category AS product, hazard_category, count(*) AS n
    FROM opening_instances
    WHERE product_category IS NOT NULL AND hazard_category IS NOT NULL
    GROUP BY ALL
)
SELECT product, hazard_category AS most_common_hazard, n AS hazard_instances,
       CAST(sum(n) OVER (PARTITION BY product) AS BIGINT) AS product_instances,
       CAST(count(*) OVER (PARTITION BY product, n) AS INTEGER) AS tied_hazards
FROM counts
QUALIFY row_number() OVER (PARTITION BY product ORDER BY n DESC, hazard_category) = 1
