-- Captures with a status other than 200 or no response.
SELECT capture_seq, platform, url, page_kind, http_status, error_class FROM raw_pages
WHERE http_status IS NULL OR http_status <> 200
