-- Every feed record with the start of its 10-minute arrival bucket.
SELECT *, (CAST(floor(epoch(received_at)) AS BIGINT) // 600) * 600 AS bucket FROM feed_posts
