-- Per active keyword: the posts it matches, their authors, and the posts no other keyword of its stream matches.
WITH kw AS (
  SELECT keyword_id, stream_name, lower(regexp_replace(keyword, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS lk
  FROM keyword_lists WHERE removed_at IS NULL),
kwc AS (SELECT * FROM kw WHERE lk IS NOT NULL AND lk <> ''),
texts AS (SELECT DISTINCT text, lower(text) AS lt FROM feed_posts WHERE text IS NOT NULL),
hits AS (
  SELECT kwc.keyword_id, kwc.stream_name, texts.text,
         count(*) OVER (PARTITION BY kwc.stream_name, texts.text) AS keywords
  FROM texts JOIN kwc ON strpos(texts.lt, kwc.lk) > 0
  WHERE len(list_filter(range(1, length(texts.lt) - length(kwc.lk) + 2), lambda i:
          substr(texts.lt, i, length(kwc.lk)) = kwc.lk
          AND NOT regexp_matches(CASE WHEN i = 1 THEN '' ELSE substr(texts.lt, i - 1, 1) END, '[\p{L}\p{N}_]')
          AND NOT regexp_matches(substr(texts.lt, i + length(kwc.lk), 1), '[\p{L}\p{N}_]'))) > 0)
SELECT kwc.keyword_id, kwc.stream_name, count(f.id) AS posts, count(DISTINCT f."user".screen_name) AS authors,
       count(f.id) FILTER (WHERE h.keywords = 1) AS only_posts
FROM kwc LEFT JOIN hits h USING (keyword_id) LEFT JOIN feed_posts f ON f.text = h.text
GROUP BY 1, 2
