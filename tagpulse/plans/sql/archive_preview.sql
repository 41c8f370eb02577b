-- Archived rows of the ten earliest distinct creation instants.
WITH a AS (SELECT * FROM archived_posts WHERE starts_with(batch_dir, 'cap-') AND created_at IS NOT NULL),
firsts AS (SELECT DISTINCT created_at FROM a ORDER BY created_at LIMIT 10)
SELECT id AS post_id, created_at, "user".screen_name AS screen_name, text, batch_dir
FROM a WHERE created_at IN (SELECT created_at FROM firsts)
