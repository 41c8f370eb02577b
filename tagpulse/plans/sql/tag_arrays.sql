-- Tags of every feed record, in order, repeats kept; [] when none.
SELECT id AS post_id, created_at,
       coalesce(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#')), []::VARCHAR[]) AS tags
FROM feed_posts
