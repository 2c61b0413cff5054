-- uses: indicator_triples
SELECT country, gdp_value, count(DISTINCT reference) AS num_instances, favg(estimate) AS perc_smoke
FROM indicator_triples
GROUP BY ALL
