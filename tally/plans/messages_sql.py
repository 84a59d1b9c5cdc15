"""Reference SQL for the message feed jobs, for DuckDB over ``messages``.

Streams end once the whole table has arrived, so each job's final result is
a query over the table.
"""

# Split at every single space with trailing empty tokens dropped: an empty
# text gives one empty token and a text of only spaces gives none.
_WORDS = """
words AS (
  SELECT message_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position, unnest(t) AS word
  FROM (SELECT message_id,
               CASE WHEN text = '' THEN ['']
                    WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(text, ' '), ' ') END AS t
        FROM messages WHERE text IS NOT NULL))"""

MESSAGE_STREAM_INGEST_SQL = """
SELECT message_id, created_at, received_at, user_name, text FROM messages
"""

MESSAGE_STREAM_TEXT_SQL = """
SELECT text FROM messages
"""

MESSAGE_STREAM_WORDS_SQL = f"""
WITH {_WORDS}
SELECT message_id, position, word FROM words
"""

MESSAGE_STREAM_HASHTAGS_SQL = f"""
WITH {_WORDS}
SELECT message_id, position, word FROM words WHERE starts_with(word, '#')
"""

MESSAGE_STREAM_WORD_FILTER_SQL = f"""
WITH {_WORDS}
SELECT message_id, position, word FROM words WHERE contains(word, 'rain')
"""

MESSAGE_STREAM_FORMATTED_SQL = """
SELECT message_id,
       strftime(created_at AT TIME ZONE 'UTC', '%a %b %d %H:%M:%S UTC %Y') || ' ' || user_name
         || ' ' || coalesce(text, 'null') AS line
FROM messages
"""

MESSAGE_STREAM_TIME_RANGE_SQL = """
SELECT message_id, created_at, user_name, text FROM messages
WHERE created_at >= TIMESTAMPTZ '2026-03-05 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-03-06 00:00:00+00'
"""

MESSAGE_KEYWORD_STREAM_SQL = """
SELECT text FROM messages WHERE contains(text, 'storm')
"""

MESSAGE_KEYWORD_TIME_RANGE_SQL = """
SELECT message_id, created_at, text FROM messages
WHERE contains(text, 'storm')
  AND created_at >= TIMESTAMPTZ '2026-03-05 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-03-06 00:00:00+00'
"""

MESSAGE_HASHTAG_COUNTS_SQL = f"""
WITH {_WORDS}
SELECT word AS hashtag, count(*) AS n FROM words WHERE starts_with(word, '#') GROUP BY word
"""

MESSAGE_WORD_COUNT_SQL = f"""
WITH {_WORDS}
SELECT word, count(*) AS n FROM words WHERE word <> '' GROUP BY word
"""

MESSAGE_KEYWORD_COUNTS_PER_AUTHOR_SQL = """
SELECT user_name, count(*) AS n FROM messages WHERE contains(text, 'storm') GROUP BY user_name
"""

MESSAGE_HASHTAG_COUNTS_HOURLY_SQL = f"""
WITH {_WORDS},
stamped AS (
  SELECT w.word, date_trunc('hour', m.created_at) AS window_start
  FROM words w JOIN (SELECT DISTINCT message_id, created_at FROM messages) m
    ON w.message_id = m.message_id)
SELECT window_start, word AS hashtag, count(*) AS n FROM stamped
WHERE starts_with(word, '#') GROUP BY window_start, word
"""

MESSAGE_AUTHOR_SESSIONS_SQL = """
WITH once AS (SELECT DISTINCT message_id, user_name, created_at FROM messages),
marked AS (
  SELECT *, CASE WHEN created_at < lag(created_at) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS first
  FROM once WINDOW w AS (PARTITION BY user_name ORDER BY created_at, message_id)),
numbered AS (
  SELECT *, sum(first) OVER (PARTITION BY user_name ORDER BY created_at, message_id) AS session FROM marked)
SELECT user_name, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS messages
FROM numbered GROUP BY user_name, session
"""
