-- List pages to fetch per stored position, from start down to end + 1.
WITH l AS (
  SELECT spider_name, plate_name, page_count,
         CASE WHEN page_crawled_count IS NOT NULL AND page_limit IS NOT NULL THEN page_crawled_count ELSE 0 END AS cc,
         CASE WHEN page_crawled_count IS NOT NULL AND page_limit IS NOT NULL THEN page_limit ELSE 20 END AS lim
  FROM crawl_checkpoints WHERE page_count IS NOT NULL),
s AS (SELECT *, CASE WHEN page_count - cc > 0 THEN page_count - cc ELSE 1 END AS st FROM l),
e AS (SELECT *, CASE WHEN st - lim > 0 THEN st - lim ELSE 0 END AS en FROM s)
SELECT spider_name, plate_name, CAST(p AS INTEGER) AS page, CAST(page_count - p + 1 AS INTEGER) AS crawled
FROM e, unnest(range(st, en, -1)) AS t(p)
WHERE lim > 0 AND en < st
