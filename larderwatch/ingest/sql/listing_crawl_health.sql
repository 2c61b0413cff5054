-- uses: listing_seek_dates
SELECT crawl_id, min(fetched_at) AS started_at, count(*) AS pages,
       count(*) FILTER (html IS NULL) AS not_fetched,
       count(*) FILTER (html IS NOT NULL AND date_count < 3) AS too_few_dates,
       count(*) - count(DISTINCT place) AS repeated,
       max(place) - min(place) + 1 - count(DISTINCT place) FILTER (date_count >= 3) AS holes,
       min(seek_date) AS oldest_seek_date, max(seek_date) AS newest_seek_date
FROM (SELECT *, start_row // 100 AS place FROM listing_pages)
JOIN listing_seek_dates USING (page_id)
GROUP BY crawl_id
