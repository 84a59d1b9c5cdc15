"""Reference SQL for the roster jobs, written for DuckDB over the same tables.

Each constant states in plain SQL what one job in :mod:`tally.plans.roster`
returns, over views named after the tables (``player_lines``,
``title_lines``). Tests run both and compare the results.
"""

from tally.operators.records import PLAYER_HEADER

# The roster header line as an SQL string literal.
HEADER = "'" + PLAYER_HEADER + "'"

# Player records: not the header line, at least 12 raw comma fields after
# dropping trailing empty ones; nationality is raw field 12.
RECORDS_CTE = f"""
raw AS (
  SELECT path, "offset", value,
         CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM player_lines),
records AS (
  SELECT path, "offset", value, f[1] AS name, f[2] AS club, f[12] AS nationality
  FROM raw
  WHERE value <> {HEADER}
    AND len(f) >= 12)"""

TITLES_CTE = """
titles AS (
  SELECT path, "offset",
         CASE WHEN strpos(value, ',') > 0 THEN substr(value, 1, strpos(value, ',') - 1)
              ELSE value END AS country,
         CASE WHEN strpos(value, ',') > 0 THEN substr(value, strpos(value, ',') + 1) END AS wins_text
  FROM title_lines),
title_rows AS (
  SELECT path, "offset", country, wins_text, CAST(trim(wins_text) AS INTEGER) AS wins FROM titles),
lookup AS (
  SELECT country, wins FROM title_rows
  QUALIFY row_number() OVER (PARTITION BY country ORDER BY path DESC, "offset" DESC) = 1)"""

PLAYERS_PER_NATIONALITY_SQL = f"""
WITH {RECORDS_CTE}
SELECT nationality, count(*) AS n FROM records GROUP BY nationality
"""

NATIONALITY_TOP_K_SQL = f"""
WITH {RECORDS_CTE}
SELECT CAST(row_number() OVER (ORDER BY n DESC, nationality) AS INTEGER) AS rank, nationality, n
FROM (SELECT nationality, count(*) AS n FROM records GROUP BY nationality)
ORDER BY n DESC, nationality LIMIT 20
"""

DROP_PLAYER_HEADER_LINES_SQL = f"""
SELECT path, "offset", value FROM player_lines
WHERE value <> {HEADER}
"""

PLAYER_FIELD_PROJECTION_SQL = f"""
WITH {RECORDS_CTE}
SELECT path, "offset", name, club, nationality FROM records
"""

PLAYER_RAW_FIELD_COUNTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT CAST(len(f) AS INTEGER) AS fields, count(*) AS lines FROM raw GROUP BY 1
"""

PLAYER_SHORT_RECORD_QUARANTINE_SQL = f"""
WITH {RECORDS_CTE}
SELECT path, "offset", CAST(len(f) AS INTEGER) AS fields,
       CASE WHEN len(f) >= 12 THEN 'ok' ELSE 'short' END AS status
FROM raw
WHERE value <> {HEADER}
"""

PLAYER_LINE_QUALITY_COUNTS_SQL = f"""
WITH {RECORDS_CTE},
classed AS (
  SELECT path, "offset", value,
         CASE WHEN value = {HEADER} THEN 'header'
              WHEN value = '' THEN 'blank'
              WHEN len(f) < 12 THEN 'short' ELSE 'record' END AS kind
  FROM raw),
repeats AS (
  SELECT path, count(*) AS repeated_records FROM (
    SELECT path, row_number() OVER (PARTITION BY path, value ORDER BY "offset") AS k
    FROM classed WHERE kind = 'record') WHERE k > 1 GROUP BY path)
SELECT c.path, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'header') AS header_lines,
       count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
       count(*) FILTER (WHERE kind = 'short') AS short_lines,
       count(*) FILTER (WHERE kind = 'record') AS records,
       CAST(coalesce(any_value(r.repeated_records), 0) AS BIGINT) AS repeated_records
FROM classed c LEFT JOIN repeats r ON c.path = r.path
GROUP BY c.path
"""

SCAN_TITLE_LOOKUP_SQL = f"""
WITH {TITLES_CTE}
SELECT country, wins FROM lookup
"""

NATIONALITY_SPELLING_LOSSES_SQL = f"""
WITH {RECORDS_CTE}, {TITLES_CTE},
countries AS (SELECT DISTINCT country FROM titles)
SELECT nationality, country, count(*) AS n
FROM records JOIN countries ON trim(lower(nationality), ' ') = trim(lower(country), ' ')
WHERE trim(nationality, ' ') <> '' AND nationality NOT IN (SELECT country FROM countries)
GROUP BY nationality, country
"""

PLAYERS_WITH_TITLE_COUNT_SQL = f"""
WITH {RECORDS_CTE}, {TITLES_CTE}
SELECT r.path, r."offset", r.nationality, CAST(coalesce(l.wins, 0) AS INTEGER) AS wins
FROM records r LEFT JOIN lookup l ON r.nationality = l.country AND r.nationality <> ''
"""

PLAYERS_BY_TITLES_HISTOGRAM_SQL = f"""
WITH {RECORDS_CTE}, {TITLES_CTE}
SELECT CAST(coalesce(l.wins, 0) AS VARCHAR) AS wins, count(*) AS n
FROM records r LEFT JOIN lookup l ON r.nationality = l.country AND r.nationality <> ''
GROUP BY 1 ORDER BY 1 DESC
"""

PLAYERS_BY_TITLES_NO_LOOKUP_SQL = f"""
WITH {RECORDS_CTE}
SELECT '0' AS wins, count(*) AS n FROM records GROUP BY 1
"""

CHAMPION_COUNTRY_REPORT_SQL = f"""
WITH {RECORDS_CTE}, {TITLES_CTE},
counts AS (SELECT nationality, count(*) AS n FROM records GROUP BY nationality)
SELECT t.country, t.wins_text AS wins, coalesce(c.n, 0) AS players,
       t.country || chr(9) || 'wins: ' || coalesce(t.wins_text, '') || chr(9) || 'players: '
         || CAST(coalesce(c.n, 0) AS VARCHAR) AS line
FROM title_rows t LEFT JOIN counts c ON t.country = c.nationality
ORDER BY t.country, t."offset"
"""

TITLE_COUNTRY_PLAYER_COUNTS_SQL = f"""
WITH {RECORDS_CTE}, {TITLES_CTE},
counts AS (SELECT nationality, count(*) AS n FROM records GROUP BY nationality)
SELECT t.country, t.wins, coalesce(c.n, 0) AS n
FROM title_rows t LEFT JOIN counts c ON t.country = c.nationality
"""

TITLE_COUNTRY_COUNTS_INNER_SQL = f"""
WITH {RECORDS_CTE}, {TITLES_CTE},
counts AS (SELECT nationality, count(*) AS n FROM records GROUP BY nationality)
SELECT t.country, t.wins, c.n
FROM title_rows t JOIN counts c ON t.country = c.nationality
"""

PLAYERS_PER_TITLE_COUNT_SQL = f"""
WITH {RECORDS_CTE}, {TITLES_CTE},
counts AS (SELECT nationality, count(*) AS n FROM records GROUP BY nationality)
SELECT t.wins, CAST(sum(c.n) AS BIGINT) AS n
FROM title_rows t JOIN counts c ON t.country = c.nationality
GROUP BY t.wins ORDER BY t.wins DESC
"""

UNION_TAGGED_SOURCES_SQL = f"""
WITH {RECORDS_CTE}, {TITLES_CTE}
SELECT country AS key, '0' AS tag, wins_text AS value FROM title_rows
UNION ALL
SELECT nationality AS key, '1' AS tag, '1' AS value FROM records
"""

TITLE_ROWS_FIRST_PER_COUNTRY_SQL = f"""
WITH {RECORDS_CTE}, {TITLES_CTE},
tagged AS (
  SELECT country AS key, '0' AS tag, wins_text AS value, path, "offset" FROM title_rows
  UNION ALL
  SELECT nationality, '1', '1', path, "offset" FROM records)
SELECT key,
       CAST(row_number() OVER (PARTITION BY key ORDER BY tag,
            CASE WHEN tag = '0' THEN "offset" END, path, "offset") AS INTEGER) AS position,
       tag, value, path, "offset"
FROM tagged
"""

PLAYER_LOOKUP_COUNTERS_SQL = f"""
WITH {RECORDS_CTE}, {TITLES_CTE},
flags AS (
  SELECT value = {HEADER} AS is_header,
         len(f) >= 12 AS is_long,
         CASE WHEN len(f) >= 12 THEN f[12] END AS nationality
  FROM raw),
counted AS (
  SELECT count(*) FILTER (WHERE is_header) AS header_lines,
         count(*) FILTER (WHERE NOT is_header AND NOT is_long) AS short_records,
         count(*) FILTER (WHERE NOT is_header AND is_long) AS records,
         count(*) FILTER (WHERE NOT is_header AND is_long
                          AND nationality IN (SELECT country FROM title_rows)) AS lookup_hits
  FROM flags)
SELECT 'header_lines' AS counter, header_lines AS value FROM counted
UNION ALL SELECT 'short_records', short_records FROM counted
UNION ALL SELECT 'records', records FROM counted
UNION ALL SELECT 'lookup_hits', lookup_hits FROM counted
"""

WRITE_COMPRESSED_HISTOGRAM_SQL = f"""
WITH {RECORDS_CTE}, {TITLES_CTE}
SELECT CAST(coalesce(l.wins, 0) AS VARCHAR) || chr(9) || CAST(count(*) AS VARCHAR) AS line
FROM records r LEFT JOIN lookup l ON r.nationality = l.country AND r.nationality <> ''
GROUP BY coalesce(l.wins, 0)
"""

WRITE_BLOCK_COMPRESSED_HISTOGRAM_SQL = PLAYERS_BY_TITLES_HISTOGRAM_SQL

PLAYER_LINE_QUALITY_SUMMARY_SQL = f"""
WITH per_file AS ({PLAYER_LINE_QUALITY_COUNTS_SQL})
SELECT count(*) AS files,
       CAST(coalesce(sum(lines), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(header_lines), 0) AS BIGINT) AS header_lines,
       CAST(coalesce(sum(blank_lines), 0) AS BIGINT) AS blank_lines,
       CAST(coalesce(sum(short_lines), 0) AS BIGINT) AS short_lines,
       CAST(coalesce(sum(records), 0) AS BIGINT) AS records,
       CAST(coalesce(sum(repeated_records), 0) AS BIGINT) AS repeated_records
FROM per_file
"""
