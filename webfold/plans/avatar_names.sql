-- Avatar file name: the text after the last '?'.
SELECT raw, regexp_extract(raw, '[^?]*$') AS name
FROM (SELECT DISTINCT user_img AS raw FROM user_obs WHERE user_img IS NOT NULL)
