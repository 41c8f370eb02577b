-- The 20 most used tags of the archive, ties by tag.
WITH occ AS (
  SELECT CAST(floor(epoch(created_at)) AS BIGINT) AS s,
         unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag
  FROM archived_posts WHERE starts_with(batch_dir, 'cap-')),
c AS (SELECT tag, CAST(count(*) AS BIGINT) AS score FROM occ GROUP BY 1)
SELECT rank, tag, score FROM (
  SELECT CAST(row_number() OVER (ORDER BY score DESC, tag) AS INTEGER) AS rank, tag, score FROM c)
WHERE rank <= 20
