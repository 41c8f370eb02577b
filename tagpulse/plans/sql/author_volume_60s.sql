-- Posts per non-null author over [E-60, E), every second.
WITH p AS (
  SELECT CAST(floor(epoch(created_at)) AS BIGINT) AS s, "user".screen_name AS screen_name
  FROM feed_posts WHERE created_at IS NOT NULL AND "user".screen_name IS NOT NULL),
panes AS (SELECT s + 1 AS e, screen_name, count(*) AS n FROM p GROUP BY 1, 2)
SELECT e + i AS window_end, screen_name, CAST(sum(n) AS BIGINT) AS score
FROM panes, range(0, 60) r(i) GROUP BY 1, 2
