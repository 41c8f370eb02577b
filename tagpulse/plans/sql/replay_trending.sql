-- Top 10 tags of each window of the last 10 ticks, with totals; window_end counts ticks.
WITH t AS (
  SELECT "user".screen_name AS screen_name, text, dense_rank() OVER (ORDER BY created_at) - 1 AS tick
  FROM archived_posts WHERE starts_with(batch_dir, 'cap-') AND created_at IS NOT NULL),
occ AS (SELECT tick, unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag FROM t),
scores AS (SELECT tick + i AS window_end, tag, CAST(count(*) AS BIGINT) AS score FROM occ, range(1, 11) r(i) GROUP BY 1, 2),
totals AS (SELECT window_end, CAST(count(*) AS BIGINT) AS total FROM scores GROUP BY 1)
SELECT window_end, rank, tag, score, total FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY score DESC, tag) AS INTEGER) AS rank FROM scores)
JOIN totals USING (window_end) WHERE rank <= 10
