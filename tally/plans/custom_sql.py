"""Reference SQL for the jobs that run caller-supplied functions, for DuckDB.

The SQL states what each job returns for the concrete function it runs.
"""

from tally.plans.corpus_sql import UTF16_LENGTH
from tally.plans.roster_sql import RECORDS_CTE, TITLES_CTE

CUSTOM_ROW_LENGTH_SQL = f"""
SELECT path, "offset", CAST({UTF16_LENGTH.format('value')} AS INTEGER) AS result FROM corpus_lines
"""

CUSTOM_FOLD_SUM_SQL = f"""
SELECT path, CAST(sum({UTF16_LENGTH.format('value')}) AS BIGINT) AS total
FROM corpus_lines GROUP BY path
"""

CUSTOM_FLAT_MAP_SQL = f"""
WITH {RECORDS_CTE}, {TITLES_CTE}
SELECT r.path, r."offset", CAST(coalesce(l.wins, 0) AS VARCHAR) AS wins
FROM records r LEFT JOIN lookup l ON r.nationality = l.country
"""

CUSTOM_GROUP_REDUCER_SQL = f"""
WITH {RECORDS_CTE}
SELECT nationality, count(*) AS n FROM records GROUP BY nationality
"""

CUSTOM_ROW_PREDICATE_SQL = """
SELECT message_id, text FROM messages WHERE contains(text, 'storm')
"""
