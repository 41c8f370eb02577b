-- The 10 most active authors over the last 60 ticks at every tick, ties by name.
WITH t AS (
  SELECT "user".screen_name AS screen_name, text, dense_rank() OVER (ORDER BY created_at) - 1 AS tick
  FROM archived_posts WHERE starts_with(batch_dir, 'cap-') AND created_at IS NOT NULL),
occ AS (SELECT tick, unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag FROM t),
scores AS (
  SELECT tick + i AS window_end, screen_name, CAST(count(*) AS BIGINT) AS score
  FROM t, range(1, 61) r(i) WHERE screen_name IS NOT NULL GROUP BY 1, 2)
SELECT window_end, rank, screen_name, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY score DESC, screen_name) AS INTEGER) AS rank
  FROM scores) WHERE rank <= 10
