-- Per member: current topics and comments, first and last publish time.
WITH cur AS (
  SELECT platform, post_id, arg_min_null(topic_type, obs_seq) AS topic_type, arg_min_null(user_id, obs_seq) AS user_id,
         arg_max(publish_time, obs_seq) FILTER (WHERE publish_time IS NOT NULL) AS publish_time
  FROM post_obs GROUP BY platform, post_id)
SELECT platform, user_id, count(*) FILTER (WHERE topic_type = 'topic') AS topics,
       count(*) FILTER (WHERE topic_type = 'comment') AS comments,
       min(publish_time) AS first_post, max(publish_time) AS last_post
FROM cur GROUP BY platform, user_id
