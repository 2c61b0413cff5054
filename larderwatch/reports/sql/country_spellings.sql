WITH spellings AS (
    SELECT country, lower(trim(country, ' ')) AS folded, count(*) AS n FROM notification_countries GROUP BY country
), usual AS (
    SELECT * FROM spellings QUALIFY row_number() OVER (PARTITION BY folded ORDER BY n DESC, country) = 1
)
SELECT s.country AS spelling, s.n AS spelling_rows, u.country AS usual_spelling, u.n AS usual_rows
FROM spellings s JOIN usual u USING (folded)
WHERE s.country <> u.country
