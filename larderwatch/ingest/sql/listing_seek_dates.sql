-- Each page's dates, on pages whose dates hold no entity but &nbsp;.
WITH runs AS (
    SELECT page_id, replace(unnest(regexp_extract_all(html, '>([^<>]+)<', 1)), '&nbsp;', ' ') AS run
    FROM listing_pages
), dates AS (
    SELECT page_id, regexp_extract(run, '^[\s\pZ]*(\d{1,2}/\d{1,2}/\d{4})[\s\pZ]*$', 1) AS written,
           CAST(try_strptime(written, '%d/%m/%Y') AS DATE) AS day
    FROM runs
)
SELECT p.page_id, CAST(count(d.day) AS INTEGER) AS date_count, min(d.day) AS oldest_date, max(d.day) AS newest_date,
       list(d.day ORDER BY d.day DESC)[3] AS seek_date
FROM listing_pages p
LEFT JOIN dates d ON d.page_id = p.page_id AND year(d.day) > 0
GROUP BY p.page_id
