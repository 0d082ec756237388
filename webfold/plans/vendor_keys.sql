-- Hashed vendor key and current item count per (platform, vendor name).
WITH g AS (SELECT platform, arg_min_null(user_name, obs_seq) AS user_name FROM goods_obs GROUP BY platform, goods_id)
SELECT platform, user_name, sha1(platform || '_' || user_name) AS vendor_uuid, count(*) AS goods_count
FROM g WHERE user_name IS NOT NULL GROUP BY platform, user_name
