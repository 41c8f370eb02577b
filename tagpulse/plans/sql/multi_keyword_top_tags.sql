-- For every keyword stream, each second's top 3 tags among its matching posts.
WITH kw AS (
  SELECT stream_name, lower(regexp_replace(keyword, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS lk
  FROM keyword_lists WHERE removed_at IS NULL),
kwc AS (SELECT DISTINCT stream_name, lk FROM kw WHERE lk IS NOT NULL AND lk <> ''),
streams AS (SELECT DISTINCT stream_name FROM keyword_lists),
texts AS (SELECT DISTINCT text, lower(text) AS lt FROM feed_posts WHERE text IS NOT NULL),
hits AS (
  SELECT DISTINCT kwc.stream_name, texts.text FROM texts JOIN kwc ON strpos(texts.lt, kwc.lk) > 0
  WHERE len(list_filter(range(1, length(texts.lt) - length(kwc.lk) + 2), lambda i:
          substr(texts.lt, i, length(kwc.lk)) = kwc.lk
          AND NOT regexp_matches(CASE WHEN i = 1 THEN '' ELSE substr(texts.lt, i - 1, 1) END, '[\p{L}\p{N}_]')
          AND NOT regexp_matches(substr(texts.lt, i + length(kwc.lk), 1), '[\p{L}\p{N}_]'))) > 0),
matched AS (
  SELECT s.stream_name, f.* FROM streams s JOIN feed_posts f
    ON s.stream_name NOT IN (SELECT stream_name FROM kwc)
  UNION ALL
  SELECT h.stream_name, f.* FROM hits h JOIN feed_posts f ON f.text = h.text),
occ AS (
  SELECT stream_name, CAST(floor(epoch(created_at)) AS BIGINT) AS s,
         unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag
  FROM matched WHERE created_at IS NOT NULL),
scores AS (SELECT stream_name, s + 1 AS window_end, tag, CAST(count(*) AS BIGINT) AS score FROM occ GROUP BY 1, 2, 3)
SELECT stream_name, window_end, rank, tag, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY stream_name, window_end ORDER BY score DESC, tag) AS INTEGER) AS rank
  FROM scores) WHERE rank <= 3
