-- Feed rows per 10-minute arrival batch [B-600, B).
SELECT (CAST(floor(epoch(received_at)) AS BIGINT) // 600) * 600 + 600 AS window_end, CAST(count(*) AS BIGINT) AS n
FROM feed_posts GROUP BY 1
