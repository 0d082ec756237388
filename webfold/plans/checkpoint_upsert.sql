-- Stored positions after applying the writes: the largest update_seq wins both counts.
WITH u AS (SELECT spider_name, plate_name, arg_max(page_count, update_seq) AS page_count,
                  arg_max(page_crawled_count, update_seq) AS page_crawled_count
           FROM progress_updates GROUP BY spider_name, plate_name)
SELECT coalesce(s.spider_name, u.spider_name) AS spider_name, coalesce(s.plate_name, u.plate_name) AS plate_name,
       CASE WHEN u.spider_name IS NOT NULL THEN u.page_count ELSE s.page_count END AS page_count,
       CASE WHEN u.spider_name IS NOT NULL THEN u.page_crawled_count ELSE s.page_crawled_count END AS page_crawled_count,
       s.page_limit
FROM crawl_checkpoints s FULL OUTER JOIN u ON s.spider_name = u.spider_name AND s.plate_name = u.plate_name
