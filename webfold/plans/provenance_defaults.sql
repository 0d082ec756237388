-- Provenance stamp of each capture.
SELECT capture_seq, platform, lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)', 1)) AS domain,
       'en_us' AS lang, 'tor' AS net_type, crawl_time
FROM raw_pages
