-- uses: country_totals
WITH plotted AS (
    SELECT dimension, country, num_instances AS total FROM country_totals WHERE num_instances > 50
), places AS (
    SELECT dimension, totals, p, least(greatest(len(totals) * CAST(p AS DOUBLE) + 0.5, 1), len(totals)) AS place
    FROM (SELECT dimension, list(total ORDER BY total) AS totals FROM plotted GROUP BY dimension),
         (VALUES (0.25), (0.5), (0.75)) AS wanted (p)
), quantiles AS (
    SELECT dimension, p,
           totals[CAST(floor(place) AS INTEGER)] * (1 - place % 1)
               + totals[CAST(ceil(place) AS INTEGER)] * (place % 1) AS q
    FROM places
), boxes AS (
    SELECT dimension, min(q) AS q1, max(q) FILTER (p = 0.5) AS median, max(q) AS q3 FROM quantiles GROUP BY dimension
), fenced AS (
    SELECT *, total BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM plotted JOIN boxes USING (dimension)
)
SELECT dimension, count(*) AS countries, min(total) AS minimum, q1, median, q3, max(total) AS maximum,
       min(total) FILTER (inside) AS lower_whisker, max(total) FILTER (inside) AS upper_whisker,
       coalesce(list(country ORDER BY country) FILTER (NOT inside), []) AS outliers
FROM fenced
GROUP BY dimension, q1, median, q3
