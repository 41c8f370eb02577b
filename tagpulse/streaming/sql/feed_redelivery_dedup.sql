-- One row per post id: the row received first.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at) AS rn FROM feed_posts) WHERE rn = 1
