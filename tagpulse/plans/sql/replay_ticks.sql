-- Each archived row with the dense rank (from 0) of its creation instant.
SELECT id AS post_id, created_at, CAST(dense_rank() OVER (ORDER BY created_at) - 1 AS BIGINT) AS tick
FROM archived_posts WHERE starts_with(batch_dir, 'cap-') AND created_at IS NOT NULL
