-- Per-pane distinct authors, summed over the 15 panes of each 30 s window.
WITH occ AS (
  SELECT id AS post_id, created_at, "user".screen_name AS screen_name,
         CAST(floor(epoch(created_at)) AS BIGINT) AS s,
         unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag
  FROM feed_posts),
panes AS (
  SELECT (s // 2) * 2 + 2 AS p, tag, count(DISTINCT screen_name) AS u FROM occ WHERE s IS NOT NULL GROUP BY 1, 2)
SELECT p + 2 * i AS window_end, tag, CAST(sum(u) AS BIGINT) AS score
FROM panes, range(0, 15) r(i) GROUP BY 1, 2
