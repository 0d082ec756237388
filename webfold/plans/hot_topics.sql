-- Top 20 current topics by view count, ties by post_id.
WITH cur AS (
  SELECT post_id, arg_min_null(topic_type, obs_seq) AS topic_type, arg_min_null(title, obs_seq) AS title,
         arg_max(clicks_times, obs_seq) FILTER (WHERE clicks_times IS NOT NULL) AS clicks_times
  FROM post_obs GROUP BY platform, post_id)
SELECT CAST(row_number() OVER (ORDER BY clicks_times DESC, post_id) AS INTEGER) AS rank, post_id, title, clicks_times
FROM cur WHERE topic_type = 'topic' AND clicks_times IS NOT NULL
ORDER BY clicks_times DESC, post_id LIMIT 20
