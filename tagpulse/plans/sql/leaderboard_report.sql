-- Volume report lines: a header with the window's total, then one line per top-10 entry.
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
ranked AS (
  SELECT window_end, tag, score, CAST(row_number() OVER (PARTITION BY window_end ORDER BY score DESC, tag) AS INTEGER) AS rank
  FROM scores)
SELECT window_end, 0 AS line_no, 'Top Volume Hashtags in past 30 seconds (' || CAST(count(*) AS VARCHAR) || ' total):' AS line
FROM scores GROUP BY 1
UNION ALL
SELECT window_end, rank, tag || ' (' || CAST(score AS VARCHAR) || ' tweets)' FROM ranked WHERE rank <= 10
