-- One row per id: the copy with the smallest batch_time, then received_at.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_time, received_at) AS rn
  FROM archived_posts WHERE starts_with(batch_dir, 'cap-')) WHERE rn = 1
