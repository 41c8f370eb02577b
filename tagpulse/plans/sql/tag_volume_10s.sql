-- Occurrences per tag over [E-10, E) for every E that is a multiple of 1.
WITH occ AS (
  SELECT id AS post_id, created_at, "user".screen_name AS screen_name,
         CAST(floor(epoch(created_at)) AS BIGINT) AS s,
         unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag
  FROM feed_posts),
panes AS (
  SELECT (s // 1) * 1 + 1 AS p, tag, count(*) AS n FROM occ WHERE s IS NOT NULL GROUP BY 1, 2)
SELECT p + 1 * i AS window_end, tag, CAST(sum(n) AS BIGINT) AS score
FROM panes, range(0, 10 // 1) r(i) GROUP BY 1, 2
