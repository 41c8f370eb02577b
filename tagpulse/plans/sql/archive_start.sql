-- The archive's first creation instant in epoch milliseconds.
SELECT CAST(epoch_ms(min(created_at)) AS BIGINT) AS start_ms
FROM archived_posts WHERE starts_with(batch_dir, 'cap-')
