-- Content-addressed id of every distinct post, member and item.
SELECT DISTINCT 'post' AS kind, platform, post_id AS id, sha1(platform || '_' || post_id) AS uuid FROM post_obs
UNION
SELECT DISTINCT 'user', platform, user_id, sha1(platform || '_' || user_id) FROM user_obs
UNION
SELECT DISTINCT 'goods', platform, goods_id, sha1(platform || '_' || goods_id) FROM goods_obs
