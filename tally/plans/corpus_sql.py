"""Reference SQL for the corpus jobs, written for DuckDB over ``corpus_lines``."""

# Tokens: maximal runs of characters other than space, tab, LF, CR, form feed.
_TOKENS = r"""
tokens AS (
  SELECT path, "offset", unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word
  FROM corpus_lines),
counts AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)"""

# UTF-16 length: code points plus one for each character above U+FFFF.
UTF16_LENGTH = r"(length({0}) + length(regexp_replace({0}, '[^\x{{10000}}-\x{{10FFFF}}]', '', 'g')))"

CORPUS_WORD_COUNT_SQL = f"""
WITH {_TOKENS}
SELECT word, n FROM counts ORDER BY word
"""

CORPUS_TOKENS_SQL = r"""
SELECT path, "offset", CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position, unnest(t) AS word
FROM (SELECT path, "offset", regexp_extract_all(value, '[^ \t\n\r\f]+') AS t FROM corpus_lines)
"""

CORPUS_GREP_COUNT_SQL = """
SELECT count(*) AS n, hit
FROM (SELECT unnest(regexp_extract_all(value, 'prop')) AS hit FROM corpus_lines)
GROUP BY hit ORDER BY n DESC, hit
"""

CORPUS_TAG_COUNTS_SQL = """
SELECT count(*) AS n, hit
FROM (SELECT unnest(regexp_extract_all(value, '</?[a-z]+>')) AS hit FROM corpus_lines)
GROUP BY hit ORDER BY n DESC, hit
"""

CORPUS_REGEX_MATCHES_SQL = """
SELECT path, "offset", CAST(generate_subscripts(m, 1) - 1 AS INTEGER) AS match_index, unnest(m) AS hit
FROM (SELECT path, "offset", regexp_extract_all(value, '</?[a-z]+>') AS m FROM corpus_lines)
"""

CORPUS_TOTAL_LENGTH_SQL = f"""
SELECT CAST(coalesce(sum({UTF16_LENGTH.format('value')}), 0) AS BIGINT) AS total FROM corpus_lines
"""

CORPUS_LINE_LENGTHS_SQL = f"""
SELECT path, "offset", CAST({UTF16_LENGTH.format('value')} AS INTEGER) AS length FROM corpus_lines
"""

TOP_TOKENS_SQL = f"""
WITH {_TOKENS}
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM counts ORDER BY n DESC, word LIMIT 20
"""

WORDS_BY_LENGTH_THEN_KEY_SQL = f"""
WITH {_TOKENS}
SELECT row_number() OVER (ORDER BY {UTF16_LENGTH.format('word')}, word) AS position, word, n
FROM counts
"""

WRITE_TSV_LINES_SQL = f"""
WITH {_TOKENS}
SELECT word || chr(9) || CAST(n AS VARCHAR) AS line FROM counts
"""

RERUN_OVERWRITE_OUTPUT_SQL = WRITE_TSV_LINES_SQL

ROUTE_WORDS_BY_INITIAL_SQL = f"""
WITH {_TOKENS}
SELECT word, n, CASE WHEN regexp_matches(word, '^[a-kA-K]') THEN 0 ELSE 1 END AS bucket
FROM counts
"""

ROUTE_WORDS_BY_LENGTH_SQL = f"""
WITH {_TOKENS}
SELECT word, n, CASE WHEN {UTF16_LENGTH.format('word')} < 6 THEN 0 ELSE 1 END AS bucket
FROM counts
"""

SCAN_CORPUS_TEXT_SQL = """
SELECT path, value FROM corpus_lines
"""

CORPUS_FILE_WORD_COUNTS_SQL = f"""
WITH {_TOKENS}
SELECT path, word, count(*) AS n FROM tokens GROUP BY path, word
"""

CORPUS_FILE_KEYWORDS_SQL = r"""
WITH words AS (
  SELECT path, lower(unnest(regexp_extract_all(regexp_replace(value, '<[^>]*>', '', 'g'), '\p{L}+'))) AS word
  FROM corpus_lines),
counts AS (SELECT path, word, count(*) AS n FROM words GROUP BY path, word),
scored AS (
  SELECT path, word, n,
         round(n * ln((SELECT count(DISTINCT path) FROM corpus_lines)
                      / count(*) OVER (PARTITION BY word)::DOUBLE), 6) AS score
  FROM counts),
ranked AS (
  SELECT path, row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS rank, word, n, score
  FROM scored WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 10
"""
