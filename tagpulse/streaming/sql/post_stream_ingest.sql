-- Every feed record flattened into the post schema.
SELECT id AS post_id, created_at, received_at, "user".screen_name AS screen_name, text, lang, source FROM feed_posts
