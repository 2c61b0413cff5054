-- uses: instances
WITH chosen AS (
    SELECT * FROM instances WHERE alert_year > 2000 AND alert_year <= 2019 AND notification_category = 'alert'
), yearly AS (
    SELECT distribution, alert_year, count(*) AS n FROM chosen WHERE distribution IS NOT NULL GROUP BY ALL
), plotted AS (
    SELECT distribution, sum(n) AS total FROM yearly GROUP BY distribution HAVING total > 50
), quartiles AS (
    SELECT totals[CAST(floor(place) AS INTEGER)] * (1 - place % 1) + totals[CAST(ceil(place) AS INTEGER)] * (place % 1) AS q
    FROM (
        SELECT totals, least(greatest(len(totals) * CAST(p AS DOUBLE) + 0.5, 1), len(totals)) AS place
        FROM (SELECT list(total ORDER BY total) AS totals FROM plotted), (VALUES (0.25), (0.5), (0.75)) AS wanted (p)
    )
), fenced AS (
    SELECT *, total BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM plotted, (SELECT min(q) AS q1, median(q) AS q2, max(q) AS q3 FROM quartiles)
), panels (panel, label, detail, amount) AS (
    SELECT 'product', product_category, hazard_category, CAST(count(*) AS DOUBLE)
    FROM chosen WHERE hazard_category IS NOT NULL GROUP BY product_category, hazard_category
    QUALIFY row_number() OVER (PARTITION BY product_category ORDER BY count(*) DESC, hazard_category) = 1
    UNION ALL SELECT 'country', distribution, NULL, count(*) FROM chosen GROUP BY distribution
    UNION ALL SELECT 'hazard', hazard_category, NULL, count(*) FROM chosen GROUP BY hazard_category
    UNION ALL SELECT 'year', CAST(alert_year AS VARCHAR), NULL, n FROM yearly WHERE distribution = 'Fennoldia'
    UNION ALL SELECT 'year_median', CAST(alert_year AS VARCHAR), NULL, median(n) FROM yearly GROUP BY alert_year
    UNION ALL SELECT 'box', distribution, if(inside, NULL, 'outlier'), total FROM fenced
    UNION ALL
    SELECT 'box_summary', unnest(['minimum', 'q1', 'median', 'q3', 'maximum', 'lower_whisker', 'upper_whisker']), NULL,
           unnest([min(total), q1, q2, q3, max(total), min(total) FILTER (inside), max(total) FILTER (inside)])
    FROM fenced GROUP BY q1, q2, q3
)
SELECT *, if(panel IN ('country', 'hazard'), row_number() OVER by_amount, NULL)::INTEGER AS place
FROM panels
WHERE label IS NOT NULL
WINDOW by_amount AS (PARTITION BY panel ORDER BY amount DESC, label)
