-- Archived rows of the 'cap' capture batches, in the flat post schema.
SELECT id AS post_id, created_at, "user".screen_name AS screen_name, text, batch_dir, batch_time
FROM archived_posts WHERE starts_with(batch_dir, 'cap-')
