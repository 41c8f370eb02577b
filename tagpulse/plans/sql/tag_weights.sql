-- Each occurrence with the number of tag occurrences of its post.
WITH t AS (
  SELECT id AS post_id, created_at,
         list_filter(string_split(text, ' '), lambda x: starts_with(x, '#')) AS tags
  FROM feed_posts)
SELECT post_id, created_at, unnest(tags) AS tag, CAST(len(tags) AS INTEGER) AS weight FROM t
