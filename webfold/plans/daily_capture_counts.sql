-- Captures, failures and distinct urls per (platform, page kind, day).
SELECT platform, page_kind, CAST(crawl_time AS DATE) AS day, count(*) AS captures,
       count(*) FILTER (WHERE error_class IS NOT NULL OR http_status IS NULL OR http_status <> 200 OR html IS NULL) AS failed,
       count(DISTINCT url) AS urls
FROM raw_pages GROUP BY ALL
