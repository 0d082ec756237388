-- Object-store paths of page text (md5 of url) and fetched images (sha1 of url).
SELECT 'text' AS kind, platform, url, 'dw-bucket/' || platform || '/text/' || md5(url) || '.txt' AS path
FROM (SELECT DISTINCT platform, url FROM raw_pages)
UNION ALL
SELECT 'image', platform, url, 'dw-bucket/' || platform || '/images/' || sha1(url) || '.jpg'
FROM (SELECT DISTINCT platform, url FROM image_fetches)
