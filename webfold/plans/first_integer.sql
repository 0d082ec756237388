-- First run of ASCII digits in the first line of each item name, 0 when none.
SELECT raw, coalesce(CAST(nullif(regexp_extract(split_part(raw, chr(10), 1), '[0-9]+'), '') AS BIGINT), 0) AS value
FROM (SELECT DISTINCT goods_name AS raw FROM goods_obs WHERE goods_name IS NOT NULL)
