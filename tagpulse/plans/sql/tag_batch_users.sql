-- Distinct non-null authors per (2 s pane, tag).
WITH occ AS (
  SELECT id AS post_id, created_at, "user".screen_name AS screen_name,
         CAST(floor(epoch(created_at)) AS BIGINT) AS s,
         unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag
  FROM feed_posts)
SELECT (s // 2) * 2 + 2 AS window_end, tag, CAST(count(DISTINCT screen_name) AS BIGINT) AS score
FROM occ WHERE s IS NOT NULL GROUP BY 1, 2
