-- The 10 tags of each 30 s window whose distinct authors have the most followers together.
WITH occ AS (
  SELECT "user".screen_name AS author, "user".followers_count AS followers,
         CAST(floor(epoch(created_at)) AS BIGINT) AS s,
         unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag
  FROM feed_posts),
authors AS (
  SELECT (s // 2) * 2 + 2 + 2 * i AS window_end, tag, author, coalesce(max(followers), 0) AS followers
  FROM occ, range(0, 15) r(i) WHERE s IS NOT NULL GROUP BY 1, 2, 3),
scores AS (
  SELECT window_end, tag, CAST(coalesce(sum(followers) FILTER (author IS NOT NULL), 0) AS BIGINT) AS score
  FROM authors GROUP BY 1, 2)
SELECT window_end, rank, tag, score FROM (
  SELECT window_end, tag, score,
         CAST(row_number() OVER (PARTITION BY window_end ORDER BY score DESC, tag) AS INTEGER) AS rank
  FROM scores) WHERE rank <= 10
