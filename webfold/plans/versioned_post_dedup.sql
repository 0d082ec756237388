-- One row per post version (platform, url, update_time), smallest obs_seq.
SELECT platform, url, update_time, min(obs_seq) AS obs_seq FROM post_obs GROUP BY platform, url, update_time
