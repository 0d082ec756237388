-- sha256 of platform || url || '' per distinct (platform, url) of image fetches.
SELECT platform, url, sha256(platform || url || '') AS digest FROM (SELECT DISTINCT platform, url FROM image_fetches)
