-- Member rows projected onto the declared user column list.
SELECT user_id, platform, user_name, user_description, url, register_time, last_active_time, post_counts,
       user_img, crawl_time FROM user_obs
