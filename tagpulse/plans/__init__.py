"""End-to-end batch queries.  Each takes a session and a folder of tables
(``feed_posts.parquet``, ``archived_posts.parquet``, ``landed_lines.parquet``,
``keyword_lists.parquet``) and returns a DataFrame."""
