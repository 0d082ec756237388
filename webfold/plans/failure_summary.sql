-- Failed captures and distinct failed urls per (platform, error class).
SELECT platform, coalesce(error_class, CASE WHEN http_status IS NOT NULL THEN 'http' END) AS error_class,
       count(*) AS failures, count(DISTINCT url) AS failed_urls
FROM raw_pages WHERE http_status IS NULL OR http_status <> 200 GROUP BY ALL
