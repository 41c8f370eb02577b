-- Archived posts grouped by creation instant, ids ascending.
SELECT created_at, CAST(count(*) AS BIGINT) AS n, list_sort(list(id)) AS post_ids
FROM archived_posts WHERE starts_with(batch_dir, 'cap-') AND created_at IS NOT NULL GROUP BY 1
