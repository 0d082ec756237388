-- Items, new items, vendors and median USD price per market category and month.
WITH item AS (SELECT platform, goods_id, arg_min_null(crawl_category, obs_seq) AS c FROM goods_obs GROUP BY ALL),
     obs AS (SELECT DISTINCT g.obs_seq, g.platform, g.goods_id, g.user_name, g.price,
                    CAST(date_trunc('month', g.crawl_time) AS DATE) AS month,
                    coalesce(trim(split_part(item.c, '>>', 1)), '') AS category
             FROM goods_obs g JOIN item USING (platform, goods_id)),
     firsts AS (SELECT platform, goods_id, min(month) AS month FROM obs GROUP BY ALL),
     priced AS (SELECT platform, goods_id, month, category,
                       arg_max(CAST(regexp_extract(price, '[0-9]+(\.[0-9]+)?') AS DOUBLE), obs_seq) AS price
                FROM obs WHERE regexp_full_match(upper(price), 'USD[0-9]+(\.[0-9]+)?|[0-9]+(\.[0-9]+)?USD') GROUP BY ALL),
     prices AS (SELECT platform, month, category, median(price) AS median_price FROM priced GROUP BY ALL)
SELECT o.platform, o.month, o.category, count(DISTINCT o.goods_id) AS items,
       count(DISTINCT o.goods_id) FILTER (WHERE f.month = o.month) AS new_items,
       count(DISTINCT o.user_name) AS vendors, any_value(p.median_price) AS median_price
FROM obs o JOIN firsts f USING (platform, goods_id)
     LEFT JOIN prices p ON p.platform = o.platform AND p.month = o.month AND p.category = o.category
GROUP BY o.platform, o.month, o.category
