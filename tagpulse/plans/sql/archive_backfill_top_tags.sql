-- Top 10 tags of every 30 s window (every 2 s) of the archive, with totals.
WITH occ AS (
  SELECT CAST(floor(epoch(created_at)) AS BIGINT) AS s,
         unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag
  FROM archived_posts WHERE starts_with(batch_dir, 'cap-')),
panes AS (SELECT (s // 2) * 2 + 2 AS p, tag, count(*) AS n FROM occ WHERE s IS NOT NULL GROUP BY 1, 2),
scores AS (SELECT p + 2 * i AS window_end, tag, CAST(sum(n) AS BIGINT) AS score FROM panes, range(0, 15) r(i) GROUP BY 1, 2),
totals AS (SELECT window_end, CAST(count(*) AS BIGINT) AS total FROM scores GROUP BY 1)
SELECT window_end, rank, tag, score, total FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY score DESC, tag) AS INTEGER) AS rank FROM scores)
JOIN totals USING (window_end) WHERE rank <= 10
