-- One observation per (kind, platform, id, day): the smallest obs_seq.
SELECT 'goods' AS kind, platform, goods_id AS id, CAST(crawl_time AS DATE) AS day, min(obs_seq) AS obs_seq
FROM goods_obs GROUP BY platform, goods_id, CAST(crawl_time AS DATE)
UNION ALL
SELECT 'user', platform, user_id, CAST(crawl_time AS DATE), min(obs_seq)
FROM user_obs GROUP BY platform, user_id, CAST(crawl_time AS DATE)
