-- Topic records of each second's top 3 tags: topic Hashtag, null key, the tag.
WITH occ AS (
  SELECT id AS post_id, created_at, "user".screen_name AS screen_name,
         CAST(floor(epoch(created_at)) AS BIGINT) AS s,
         unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag
  FROM feed_posts),
scores AS (SELECT s + 1 AS window_end, tag, count(*) AS score FROM occ WHERE s IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT window_end, tag, CAST(row_number() OVER (PARTITION BY window_end ORDER BY score DESC, tag) AS INTEGER) AS rank
  FROM scores)
SELECT window_end, rank, 'Hashtag' AS topic, CAST(NULL AS VARCHAR) AS key, tag AS value FROM ranked WHERE rank <= 3
