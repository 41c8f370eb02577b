-- Rows whose creation time is over 60 s behind the greatest creation time of
-- all rows received strictly before them.
WITH inst AS (SELECT received_at, max(created_at) AS t FROM feed_posts GROUP BY 1),
marks AS (
  SELECT received_at, max(t) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM inst)
SELECT f.id AS post_id, f.created_at, f.received_at,
       CAST(floor(epoch(m.m) - epoch(f.created_at)) AS BIGINT) AS behind_s
FROM feed_posts f JOIN marks m USING (received_at)
WHERE f.created_at IS NOT NULL AND m.m IS NOT NULL AND f.created_at < m.m - INTERVAL 60 SECOND
