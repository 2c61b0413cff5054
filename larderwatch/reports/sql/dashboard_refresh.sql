-- uses: opening_instances, country_trend_vs_median, product_top_hazard
WITH panels (panel, label, detail, amount) AS (
    SELECT 'product', product, most_common_hazard, CAST(hazard_instances AS DOUBLE) FROM product_top_hazard
    UNION ALL SELECT 'country', country, NULL, count(*) FROM opening_instances GROUP BY country
    UNION ALL SELECT 'box', country, NULL, count(*) FROM opening_instances GROUP BY country HAVING count(*) > 50
    UNION ALL SELECT 'hazard', hazard_category, NULL, count(*) FROM opening_instances GROUP BY hazard_category
    UNION ALL SELECT 'year', CAST(alert_year AS VARCHAR), NULL, count(*) FROM opening_instances GROUP BY alert_year
    UNION ALL SELECT DISTINCT 'year_median', CAST(alert_year AS VARCHAR), NULL, year_median FROM country_trend_vs_median
)
SELECT * FROM panels WHERE label IS NOT NULL
