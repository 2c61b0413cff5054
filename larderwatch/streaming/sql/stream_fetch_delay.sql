-- uses: listing_references
WITH listed AS (
    SELECT l.crawl_id, reference, min(fetched_at) AS listed_at
    FROM listing_references l JOIN listing_pages USING (page_id)
    GROUP BY l.crawl_id, reference
)
SELECT crawl_id, l.reference, listed_at, min(d.fetched_at) AS downloaded_at, count(d.fetched_at) = 0 AS overdue
FROM listed l
LEFT JOIN alert_documents d ON upper(d.reference) = l.reference AND d.xml_text IS NOT NULL
                           AND d.fetched_at BETWEEN listed_at AND listed_at + INTERVAL 168 HOURS
GROUP BY crawl_id, l.reference, listed_at
