"""Reference SQL for the hashtag jobs, for DuckDB over ``messages``."""

_TAGS = """
once AS (SELECT message_id, any_value(created_at) AS created_at, any_value(text) AS text FROM messages GROUP BY message_id),
tags AS (
  SELECT DISTINCT message_id, created_at, tag
  FROM (SELECT message_id, created_at, unnest(string_split(text, ' ')) AS tag FROM once)
  WHERE starts_with(tag, '#'))"""

MESSAGE_RELATED_HASHTAGS_SQL = f"""
WITH {_TAGS},
uses AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag),
pairs AS (
  SELECT a.tag AS first_tag, b.tag AS second_tag, count(*) AS n
  FROM tags a JOIN tags b ON a.message_id = b.message_id AND a.tag < b.tag GROUP BY ALL)
SELECT first_tag, second_tag, p.n, a.n AS n_first, b.n AS n_second,
       p.n * (SELECT count(*) FROM once)::DOUBLE / (a.n * b.n) AS lift
FROM pairs p JOIN uses a ON a.tag = first_tag JOIN uses b ON b.tag = second_tag
"""

MESSAGE_TRENDING_HASHTAGS_SQL = f"""
WITH {_TAGS},
hours AS (SELECT date_trunc('hour', created_at) AS hour, tag, count(*) AS n FROM tags GROUP BY ALL),
counted AS (
  SELECT h.hour, h.tag, h.n, CAST(coalesce(sum(b.n), 0) AS BIGINT) AS n_before
  FROM hours h LEFT JOIN hours b
    ON b.tag = h.tag AND b.hour < h.hour AND b.hour >= h.hour - INTERVAL 24 HOUR
  GROUP BY ALL)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY 24 * n - n_before DESC, tag) AS INTEGER) AS rank,
       tag AS hashtag, n, n_before, round(n - n_before / 24, 6) AS rise
FROM counted WHERE 24 * n > n_before
QUALIFY rank <= 10
"""
