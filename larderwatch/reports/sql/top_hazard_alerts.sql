-- uses: product_top_hazard
SELECT reference, product_category, hazard_category, count(*) AS num_instances
FROM opening_instances
JOIN product_top_hazard ON product = product_category AND most_common_hazard = hazard_category
GROUP BY ALL
