-- Amount and currency of each stored price text.
WITH d AS (SELECT DISTINCT obs_seq, price FROM goods_obs),
     m AS (SELECT obs_seq, price,
                  regexp_extract(price, '^([A-Za-z]+)([0-9]+(\.[0-9]+)?)$', 1) AS l1,
                  regexp_extract(price, '^([A-Za-z]+)([0-9]+(\.[0-9]+)?)$', 2) AS n1,
                  regexp_extract(price, '^([0-9]+(\.[0-9]+)?)([A-Za-z]+)$', 1) AS n2,
                  regexp_extract(price, '^([0-9]+(\.[0-9]+)?)([A-Za-z]+)$', 3) AS l2
           FROM d)
SELECT obs_seq, price,
       CAST(CASE WHEN l1 <> '' THEN n1 WHEN l2 <> '' THEN n2 END AS DECIMAL(18, 8)) AS price_amount,
       upper(CASE WHEN l1 <> '' THEN l1 WHEN l2 <> '' THEN l2 END) AS price_currency
FROM m
