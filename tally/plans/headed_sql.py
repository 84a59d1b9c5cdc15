"""Reference SQL for the vocabulary-headed file jobs, for DuckDB over ``headed_lines``."""

# First line per file, the body lines, and each file's vocabulary.
_FILES = r"""
firsts AS (
  SELECT path, arg_min("offset", "offset") AS first_offset, arg_min(value, "offset") AS header
  FROM headed_lines GROUP BY path),
body AS (
  SELECT l.path, l."offset", l.value,
         CASE WHEN strpos(l.value, chr(9)) > 0 THEN substr(l.value, 1, strpos(l.value, chr(9)) - 1)
              ELSE l.value END AS text
  FROM headed_lines l JOIN firsts f ON l.path = f.path AND l."offset" <> f.first_offset),
vocab AS (
  SELECT DISTINCT path, word FROM (
    SELECT path, unnest(string_split(
      CASE WHEN strpos(header, chr(9)) > 0 THEN substr(header, 1, strpos(header, chr(9)) - 1)
           ELSE header END, ',')) AS word
    FROM firsts) WHERE word <> ''),
tokens AS (
  SELECT path, "offset", CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position, unnest(t) AS word
  FROM (SELECT path, "offset", list_filter(string_split(text, ' '), lambda x: x <> '') AS t FROM body))"""

SPLIT_KEY_VALUE_SQL = r"""
SELECT path, "offset",
       CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, 1, strpos(value, chr(9)) - 1) ELSE value END AS key,
       CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, strpos(value, chr(9)) + 1) ELSE '' END AS value
FROM headed_lines
"""

FILE_HEADER_WORDS_SQL = f"""
WITH {_FILES}
SELECT path, word FROM vocab
"""

FILE_BODY_LINES_SQL = f"""
WITH {_FILES}
SELECT path, "offset", value AS line FROM body
"""

HEADED_SPACE_TOKENS_SQL = f"""
WITH {_FILES}
SELECT path, "offset", position, word FROM tokens
"""

HEADED_TOKENS_IN_VOCABULARY_SQL = f"""
WITH {_FILES}
SELECT t.path, t."offset", t.position, t.word
FROM tokens t SEMI JOIN vocab v ON t.path = v.path AND t.word = v.word
"""

HEADED_VOCABULARY_COUNT_SQL = f"""
WITH {_FILES}
SELECT t.word, count(*) AS n
FROM tokens t SEMI JOIN vocab v ON t.path = v.path AND t.word = v.word
GROUP BY t.word ORDER BY t.word
"""
