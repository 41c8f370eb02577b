-- Top 10 tags of every 30 s window under volume, per-pane users and activeness, with totals.
WITH t AS (
  SELECT CAST(floor(epoch(created_at)) AS BIGINT) AS s, "user".screen_name AS u,
         list_filter(string_split(text, ' '), lambda x: starts_with(x, '#')) AS tags
  FROM feed_posts WHERE created_at IS NOT NULL),
occ AS (SELECT (s // 2) * 2 + 2 AS p, u, unnest(tags) AS tag, len(tags) AS w FROM t),
panes AS (SELECT p, tag, count(*) AS v, count(DISTINCT u) AS us, sum(w) AS a FROM occ GROUP BY 1, 2),
scores AS (
  SELECT p + 2 * i AS window_end, tag, CAST(sum(v) AS BIGINT) AS volume, CAST(sum(us) AS BIGINT) AS users,
         CAST(sum(a) AS BIGINT) AS activeness
  FROM panes, range(0, 15) r(i) GROUP BY 1, 2),
totals AS (SELECT window_end, CAST(count(*) AS BIGINT) AS total FROM scores GROUP BY 1),
long AS (
  SELECT 'volume' AS metric, window_end, tag, volume AS score FROM scores
  UNION ALL SELECT 'users', window_end, tag, users FROM scores
  UNION ALL SELECT 'activeness', window_end, tag, activeness FROM scores)
SELECT metric, window_end, rank, tag, score, total FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY metric, window_end ORDER BY score DESC, tag) AS INTEGER) AS rank FROM long)
JOIN totals USING (window_end) WHERE rank <= 10
