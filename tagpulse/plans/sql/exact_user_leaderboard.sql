-- The 10 best tags of each 30 s window by the tag_exact_users_30s score, ties by tag.
WITH scores AS (
WITH occ AS (
  SELECT id AS post_id, created_at, "user".screen_name AS screen_name,
         CAST(floor(epoch(created_at)) AS BIGINT) AS s,
         unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag
  FROM feed_posts)
SELECT (s // 2) * 2 + 2 + 2 * i AS window_end, tag, CAST(count(DISTINCT screen_name) AS BIGINT) AS score
FROM occ, range(0, 15) r(i) WHERE s IS NOT NULL GROUP BY 1, 2
)
SELECT window_end, rank, tag, score FROM (
  SELECT window_end, tag, score,
         CAST(row_number() OVER (PARTITION BY window_end ORDER BY score DESC, tag) AS INTEGER) AS rank
  FROM scores) WHERE rank <= 10
