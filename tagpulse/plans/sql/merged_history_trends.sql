-- The 10 highest-volume tags of each 30 s window over the feed, the capture and the landed lines, each post once.
WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS b FROM landed_lines),
j AS (
  SELECT *, CASE WHEN json_valid(b) AND json_type(b) = 'OBJECT' THEN b END AS o FROM l),
c AS (
  SELECT *,
    json_type(o, '$.id') AS id_t,
    json_type(o, '$.created_at') AS t_t,
    json_extract_string(o, '$.created_at') AS t_s
  FROM j),
judged AS (
  SELECT *,
    CASE
      WHEN b = '' THEN 'blank'
      WHEN o IS NULL THEN 'malformed'
      WHEN json_extract(o, '$.delete') IS NOT NULL OR json_extract(o, '$.limit') IS NOT NULL THEN 'notice'
      WHEN id_t IS NULL OR id_t = 'NULL' THEN 'missing_id'
      WHEN NOT (id_t = 'BIGINT' OR (id_t = 'UBIGINT' AND TRY_CAST(json_extract(o, '$.id') AS UBIGINT) <= 9223372036854775807)) THEN 'bad_id'
      WHEN t_t IS NULL OR t_t = 'NULL' THEN 'missing_time'
      WHEN NOT (t_t = 'VARCHAR'
                AND regexp_matches(t_s, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}$')
                AND try_strptime(substr(t_s, 5), '%b %d %H:%M:%S +0000 %Y') IS NOT NULL) THEN 'bad_time'
    END AS reason
  FROM c),
posts AS (
  SELECT id, created_at, text FROM feed_posts
  UNION SELECT id, created_at, text FROM archived_posts WHERE starts_with(batch_dir, 'cap-')
  UNION SELECT TRY_CAST(json_extract(o, '$.id') AS BIGINT),
               CAST(try_strptime(substr(t_s, 5), '%b %d %H:%M:%S +0000 %Y') AS TIMESTAMPTZ),
               CASE WHEN json_type(o, '$.text') = 'VARCHAR' THEN json_extract_string(o, '$.text') END
  FROM judged WHERE reason IS NULL),
panes AS (
  SELECT (CAST(floor(epoch(created_at)) AS BIGINT) // 2) * 2 + 2 AS p, tag, count(*) AS n
  FROM (SELECT created_at, unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag FROM posts)
  WHERE created_at IS NOT NULL GROUP BY 1, 2),
scores AS (
  SELECT p + 2 * i AS window_end, tag, CAST(sum(n) AS BIGINT) AS score FROM panes, range(0, 15) r(i) GROUP BY 1, 2)
SELECT window_end, rank, tag, score, total FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY score DESC, tag) AS INTEGER) AS rank,
         count(*) OVER (PARTITION BY window_end) AS total
  FROM scores) WHERE rank <= 10
