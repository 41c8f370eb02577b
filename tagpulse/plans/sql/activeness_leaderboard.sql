-- The 10 best tags of each 30 s window by the tag_activeness_30s score, ties by tag.
WITH scores AS (
WITH t AS (
  SELECT CAST(floor(epoch(created_at)) AS BIGINT) AS s,
         list_filter(string_split(text, ' '), lambda x: starts_with(x, '#')) AS tags
  FROM feed_posts WHERE created_at IS NOT NULL),
occ AS (SELECT s, unnest(tags) AS tag, len(tags) AS w FROM t),
panes AS (SELECT (s // 2) * 2 + 2 AS p, tag, sum(w) AS a FROM occ GROUP BY 1, 2)
SELECT p + 2 * i AS window_end, tag, CAST(sum(a) AS BIGINT) AS score
FROM panes, range(0, 15) r(i) GROUP BY 1, 2
)
SELECT window_end, rank, tag, score FROM (
  SELECT window_end, tag, score,
         CAST(row_number() OVER (PARTITION BY window_end ORDER BY score DESC, tag) AS INTEGER) AS rank
  FROM scores) WHERE rank <= 10
