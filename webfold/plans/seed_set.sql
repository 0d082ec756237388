-- Distinct (platform, url) seed strings with their first added time.
SELECT platform, url, min(added_time) AS first_added FROM seed_urls GROUP BY platform, url
