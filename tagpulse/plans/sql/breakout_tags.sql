-- Per 10 minutes, the 10 tags used most surprisingly often compared with the earlier capture.
WITH now AS (
  SELECT (CAST(floor(epoch(created_at)) AS BIGINT) // 600) * 600 + 600 AS window_end,
         unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag
  FROM feed_posts WHERE created_at IS NOT NULL),
earlier AS (
  SELECT unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag
  FROM archived_posts WHERE starts_with(batch_dir, 'cap-')),
used AS (SELECT window_end, tag, count(*) AS a, sum(count(*)) OVER (PARTITION BY window_end) AS n FROM now GROUP BY 1, 2),
before AS (SELECT tag, count(*) AS b FROM earlier GROUP BY 1),
compared AS (
  SELECT window_end, tag, a, n, coalesce(b, 0) AS b, (SELECT count(*) FROM earlier) AS m
  FROM used LEFT JOIN before USING (tag)),
scored AS (
  SELECT *, 2 * (a * ln(a / (n * (a + b) / (n + m))) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (m * (a + b) / (n + m))) END) AS score
  FROM compared WHERE a * m > b * n)
SELECT window_end, CAST(rank AS INTEGER) AS rank, tag, round(score, 6) AS score, a AS occurrences, b AS baseline
FROM (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY score DESC, tag) AS rank FROM scored) WHERE rank <= 10
