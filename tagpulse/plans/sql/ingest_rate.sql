-- Rows per minute of each 10-minute arrival batch, rounded down.
SELECT window_end, n, n // 10 AS per_minute FROM (
  SELECT (CAST(floor(epoch(received_at)) AS BIGINT) // 600) * 600 + 600 AS window_end, CAST(count(*) AS BIGINT) AS n
  FROM feed_posts GROUP BY 1)
