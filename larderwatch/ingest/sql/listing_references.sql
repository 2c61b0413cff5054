-- Links to alerts, on pages whose links hold no entity but &amp;.
WITH hrefs AS (
    SELECT page_id, crawl_id, start_row, regexp_extract_all(html, '\shref=("[^"]*"|''[^'']*'')', 1) AS quoted
    FROM listing_pages
), links AS (
    SELECT page_id, crawl_id, start_row, generate_subscripts(quoted, 1) AS place,
           replace(unnest(quoted)[2:-2], '&amp;', '&') AS target
    FROM hrefs
)
SELECT page_id, crawl_id, start_row,
       CAST(row_number() OVER (PARTITION BY page_id ORDER BY place) AS INTEGER) AS link_no,
       upper(substr(target, strpos(target, 'REFERENCE=') + length('REFERENCE='))) AS reference
FROM links
WHERE contains(target, 'REFERENCE=')
