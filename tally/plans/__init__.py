"""Complete jobs, each a function of a session and a folder of tables.

* :mod:`tally.plans.roster` - player rosters and the title holders lookup:
  record counts, lookup joins, reports, quality checks and round trips.
* :mod:`tally.plans.corpus` - tokens, word and match counts, lengths,
  rankings and text round trips over a text corpus.
* :mod:`tally.plans.headed` - files whose first line is their own vocabulary.
* :mod:`tally.plans.survey` - quoted CSV extracts read with generated names.
* :mod:`tally.plans.messages` - the message feed on Structured Streaming.
* :mod:`tally.plans.custom` - jobs that run caller-supplied Python functions.

The ``*_sql`` modules beside them state in DuckDB SQL what each job returns;
the tests compare the two.
"""
