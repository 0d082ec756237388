-- Each current post with its author's hashed member key and the current user row.
WITH p AS (SELECT platform, post_id, arg_min_null(user_id, obs_seq) AS user_id FROM post_obs GROUP BY platform, post_id),
     u AS (SELECT sha1(platform || '_' || user_id) AS uuid, arg_min_null(user_name, obs_seq) AS user_name
           FROM user_obs GROUP BY platform, user_id)
SELECT p.platform, p.post_id, sha1(p.platform || '_' || p.user_id) AS user_uuid, u.uuid IS NOT NULL AS matched,
       u.user_name AS user_name_current
FROM p LEFT JOIN u ON u.uuid = sha1(p.platform || '_' || p.user_id)
