-- Stored (crawled count, limit) per plate, or the default pair (0, 20) when either is missing.
SELECT spider_name, plate_name,
       CAST(CASE WHEN page_crawled_count IS NOT NULL AND page_limit IS NOT NULL THEN page_crawled_count ELSE 0 END AS INTEGER) AS crawled_count,
       CAST(CASE WHEN page_crawled_count IS NOT NULL AND page_limit IS NOT NULL THEN page_limit ELSE 20 END AS INTEGER) AS page_limit
FROM crawl_checkpoints
