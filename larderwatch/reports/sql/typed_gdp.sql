-- Every GDP row with its year and value as numbers.
SELECT country_name AS country,
       CASE WHEN regexp_full_match(gdp_year, ' *\d{4} *') THEN CAST(gdp_year AS INTEGER) END AS gdp_year,
       CASE WHEN regexp_full_match(gdp_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(gdp_value AS DOUBLE))
            THEN TRY_CAST(gdp_value AS DOUBLE)
       END AS gdp_value
FROM country_gdp
