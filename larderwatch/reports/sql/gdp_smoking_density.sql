-- uses: smoking_by_gdp, bin_widths
WITH used AS (
    SELECT * FROM smoking_by_gdp WHERE gdp_value IS NOT NULL AND perc_smoke IS NOT NULL
), reach AS (
    SELECT width, floor(min(gdp_value) / width) AS low, floor(max(gdp_value) / width) AS high
    FROM used, bin_widths GROUP BY width HAVING high - low < 30 ORDER BY width LIMIT 1
), bins AS (
    SELECT width, unnest(generate_series(CAST(low AS BIGINT), CAST(high AS BIGINT))) * width AS bin_start FROM reach
)
SELECT bin_start, bin_start + width AS bin_end, coalesce(sum(perc_smoke), 0) AS smoke_sum,
       coalesce(sum(perc_smoke), 0) / (SELECT nullif(sum(perc_smoke), 0) FROM used) / width AS density
FROM bins LEFT JOIN used ON gdp_value >= bin_start AND gdp_value < bin_start + width
GROUP BY bin_start, width
