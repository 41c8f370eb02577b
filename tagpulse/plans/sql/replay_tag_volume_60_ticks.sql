-- Tag volume over the last 60 ticks at every tick.
WITH t AS (
  SELECT "user".screen_name AS screen_name, text, dense_rank() OVER (ORDER BY created_at) - 1 AS tick
  FROM archived_posts WHERE starts_with(batch_dir, 'cap-') AND created_at IS NOT NULL),
occ AS (SELECT tick, unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag FROM t)
SELECT tick + i AS window_end, tag, CAST(count(*) AS BIGINT) AS score FROM occ, range(1, 61) r(i) GROUP BY 1, 2
