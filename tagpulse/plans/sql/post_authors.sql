-- The author of every feed record.
SELECT id AS post_id, created_at, "user".screen_name AS screen_name FROM feed_posts
