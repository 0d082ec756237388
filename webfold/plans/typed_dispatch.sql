-- Handler per capture for known (platform, kind) pairs; others rejected.
WITH k AS (
  SELECT capture_seq, page_kind,
         coalesce((platform = 'talkhub' AND page_kind IN ('home', 'board', 'topic_list', 'thread', 'profile'))
               OR (platform = 'bazaar' AND page_kind IN ('market_home', 'market_list', 'goods', 'feedback')), false) AS known
  FROM raw_pages)
SELECT capture_seq, CASE WHEN known THEN page_kind END AS handler, NOT known AS rejected,
       CASE WHEN NOT known THEN 'unknown kind' END AS reason
FROM k
