-- Archive tag volume per 10-minute tumbling window of creation time.
WITH occ AS (
  SELECT CAST(floor(epoch(created_at)) AS BIGINT) AS s,
         unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag
  FROM archived_posts WHERE starts_with(batch_dir, 'cap-'))
SELECT (s // 600) * 600 + 600 AS window_end, tag, CAST(count(*) AS BIGINT) AS score
FROM occ WHERE s IS NOT NULL GROUP BY 1, 2
