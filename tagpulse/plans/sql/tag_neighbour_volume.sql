-- For each post and distinct tag, the summed volume of the post's other tags
-- in the 30 s window ending with the post's 2 s pane.
WITH occ AS (
  SELECT id AS post_id, created_at, "user".screen_name AS screen_name,
         CAST(floor(epoch(created_at)) AS BIGINT) AS s,
         unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag
  FROM feed_posts),
panes AS (
  SELECT (s // 2) * 2 + 2 AS p, tag, count(*) AS n FROM occ WHERE s IS NOT NULL GROUP BY 1, 2),
scores AS (
  SELECT p + 2 * i AS window_end, tag, CAST(sum(n) AS BIGINT) AS score
  FROM panes, range(0, 15) r(i) GROUP BY 1, 2),
posts AS (
  SELECT row_number() OVER () AS rid, id AS post_id,
         (CAST(floor(epoch(created_at)) AS BIGINT) // 2) * 2 + 2 AS window_end,
         list_distinct(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tags
  FROM feed_posts WHERE created_at IS NOT NULL),
pt AS (SELECT rid, post_id, window_end, unnest(tags) AS tag FROM posts),
withv AS (
  SELECT pt.*, coalesce(scores.score, 0) AS v FROM pt LEFT JOIN scores USING (window_end, tag))
SELECT post_id, window_end, tag, CAST(sum(v) OVER (PARTITION BY rid) - v AS BIGINT) AS neighbour_volume
FROM withv
