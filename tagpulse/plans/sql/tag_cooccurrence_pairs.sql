-- Per 30 s window, posts holding both tags of each pair (tag_a < tag_b).
WITH posts AS (
  SELECT CAST(floor(epoch(created_at)) AS BIGINT) AS s,
         list_distinct(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tags
  FROM feed_posts WHERE created_at IS NOT NULL),
pt AS (SELECT row_number() OVER () AS rid, s, unnest(tags) AS tag FROM posts),
pairs AS (
  SELECT a.s, a.tag AS tag_a, b.tag AS tag_b FROM pt a JOIN pt b ON a.rid = b.rid AND a.tag < b.tag),
counted AS (
  SELECT (s // 2) * 2 + 2 + 2 * i AS window_end, tag_a, tag_b, CAST(count(*) AS BIGINT) AS posts
  FROM pairs, range(0, 15) r(i) GROUP BY 1, 2, 3)
SELECT * FROM counted
