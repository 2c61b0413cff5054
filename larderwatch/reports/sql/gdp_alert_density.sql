-- uses: alerts_by_gdp, bin_widths
WITH used AS (
    SELECT * FROM alerts_by_gdp WHERE gdp_year > (SELECT min(gdp_year) FROM alerts_by_gdp) AND gdp_value IS NOT NULL
), reach AS (
    SELECT width, floor(min(gdp_value) / width) AS low, floor(max(gdp_value) / width) AS high
    FROM used, bin_widths GROUP BY width HAVING high - low < 30 ORDER BY width LIMIT 1
), bins AS (
    SELECT width, unnest(generate_series(CAST(low AS BIGINT), CAST(high AS BIGINT))) * width AS bin_start FROM reach
)
SELECT bin_start, bin_start + width AS bin_end, CAST(coalesce(sum(u.num_instances), 0) AS BIGINT) AS num_instances,
       coalesce(sum(u.num_instances), 0) / width AS density
FROM bins LEFT JOIN used u ON gdp_value >= bin_start AND gdp_value < bin_start + width
GROUP BY bin_start, width
