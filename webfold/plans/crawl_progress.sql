-- Total versus crawled list pages per spider from the positions after the writes.
WITH u AS (SELECT spider_name, plate_name, arg_max(page_count, update_seq) AS page_count,
                  arg_max(page_crawled_count, update_seq) AS page_crawled_count
           FROM progress_updates GROUP BY spider_name, plate_name),
c AS (SELECT coalesce(s.spider_name, u.spider_name) AS spider_name,
             CASE WHEN u.spider_name IS NOT NULL THEN u.page_count ELSE s.page_count END AS pc,
             CASE WHEN u.spider_name IS NOT NULL THEN u.page_crawled_count ELSE s.page_crawled_count END AS cc
      FROM crawl_checkpoints s FULL OUTER JOIN u ON s.spider_name = u.spider_name AND s.plate_name = u.plate_name)
SELECT spider_name, count(*) AS plates, CAST(coalesce(sum(pc), 0) AS BIGINT) AS total_pages,
       CAST(coalesce(sum(least(cc, pc)) FILTER (WHERE pc IS NOT NULL AND cc IS NOT NULL), 0) AS BIGINT) AS crawled_pages,
       CAST(coalesce(sum(pc), 0) - coalesce(sum(least(cc, pc)) FILTER (WHERE pc IS NOT NULL AND cc IS NOT NULL), 0) AS BIGINT) AS remaining
FROM c GROUP BY spider_name
