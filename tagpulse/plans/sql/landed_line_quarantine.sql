-- Landed lines that are not valid posts, with the first reason that applies.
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
  FROM c)
SELECT file_name, line_no, reason, line FROM judged WHERE reason IS NOT NULL
