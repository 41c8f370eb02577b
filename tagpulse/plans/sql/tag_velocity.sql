-- Volume in window E minus volume in window E-2, for tags in either window.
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
both_sides AS (
  SELECT window_end, tag, score AS d FROM scores
  UNION ALL SELECT window_end + 2, tag, -score FROM scores)
SELECT window_end, tag, CAST(sum(d) AS BIGINT) AS velocity FROM both_sides GROUP BY 1, 2
