-- Unbroken stretches of each tag among the 10 highest-volume tags of 30 s windows.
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
board AS (
SELECT window_end, rank, tag, score FROM (
  SELECT window_end, tag, score,
         CAST(row_number() OVER (PARTITION BY window_end ORDER BY score DESC, tag) AS INTEGER) AS rank
  FROM scores) WHERE rank <= 10),
marked AS (
  SELECT *, lag(window_end) OVER (PARTITION BY tag ORDER BY window_end) AS before FROM board),
numbered AS (
  SELECT *, count(*) FILTER (before IS NULL OR before <> window_end - 2)
            OVER (PARTITION BY tag ORDER BY window_end) AS stretch FROM marked)
SELECT tag, min(window_end) AS first_window_end, max(window_end) AS last_window_end, count(*) AS windows,
       min(rank) AS best_rank, max(score) AS peak_score
FROM numbered GROUP BY tag, stretch
