"""tally: counting, joining and ranking jobs over text lines and message streams.

Every job is a plain function from DataFrames (or a session and a folder of
tables) to a DataFrame, built from Spark's own operators so that Catalyst
plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
