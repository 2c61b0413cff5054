-- uses: listing_seek_dates
WITH placed AS (
    SELECT page_id, crawl_id, start_row, seek_date FROM listing_pages JOIN listing_seek_dates USING (page_id)
)
SELECT *
FROM placed page
WHERE seek_date <= DATE '2021-02-01'
  AND NOT EXISTS (
      SELECT 1 FROM placed earlier
      WHERE earlier.crawl_id = page.crawl_id AND earlier.start_row < page.start_row
        AND earlier.seek_date <= DATE '2020-01-01'
  )
