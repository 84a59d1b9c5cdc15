"""Equi-joins that differ in what happens to unmatched rows.

* :func:`lookup_with_default` keeps every fact row and gives a miss a default.
* :func:`dimension_counts` keeps every dimension row with its fact count, 0
  if none, and drops facts whose key has no dimension row.
* :func:`join_counts_inner` keeps only keys present on both sides.
* :func:`tagged_union` stacks two sources as key/tag/value rows.

Facts are always counted per key before they meet the dimension, so the join
sees one row per key instead of one per fact and a hot key cannot skew it.
Small sides are left to Spark's size-based choice: the planner broadcasts a
side whose estimated size is under ``spark.sql.autoBroadcastJoinThreshold``,
and AQE re-checks the measured size at run time, falling back to a
sort-merge join when it is larger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Tables known to be no larger than this may be broadcast.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def lookup_with_default(fact: DataFrame, lookup: DataFrame | None, fact_key: str,
                        lookup_key: str, value: str, default=0,
                        out: str | None = None) -> DataFrame:
    """Attach ``lookup[value]`` to every fact row by key; a miss gets ``default``.

    With no lookup at all every row misses. A null or empty fact key never
    matches.
    """
    out = out or value
    if lookup is None:
        return fact.withColumn(out, F.lit(default))
    side = lookup.select(F.col(lookup_key).alias("_lk"), F.col(value).alias("_lv"))
    key = F.col(fact_key)
    joined = fact.join(side, (key == F.col("_lk")) & (key != ""), "left")
    return joined.withColumn(out, F.coalesce(F.col("_lv"), F.lit(default))).drop("_lk", "_lv")


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when the values of ``df``, a table already computed, take at most ``max_bytes``.

    Texts count by their length, so a few very long keys weigh as much as many short ones.
    """
    row_bytes = F.lit(8 * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def count_by(df: DataFrame, keys: list[str | Column], name: str = "n") -> DataFrame:
    """Rows per key as a 64-bit count (partial, then final aggregation)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def dimension_counts(dim: DataFrame, counts: DataFrame, dim_key: str, count_key: str,
                     count_col: str = "n") -> DataFrame:
    """Every dimension row with the count of its key, 0 when it has none."""
    side = counts.select(F.col(count_key).alias("_ck"), F.col(count_col).alias("_cn"))
    joined = dim.join(side, F.col(dim_key) == F.col("_ck"), "left")
    return (joined.withColumn(count_col, F.coalesce(F.col("_cn"), F.lit(0)).cast("bigint"))
            .drop("_ck", "_cn"))


def join_counts_inner(dim: DataFrame, counts: DataFrame, dim_key: str, count_key: str,
                      count_col: str = "n") -> DataFrame:
    """Dimension rows whose key has a count, with that count; others drop out."""
    side = counts.select(F.col(count_key).alias("_ck"), F.col(count_col).alias("_cn"))
    joined = dim.join(side, F.col(dim_key) == F.col("_ck"), "inner")
    return joined.withColumn(count_col, F.col("_cn").cast("bigint")).drop("_ck", "_cn")


def tagged_union(sources: dict[str, DataFrame]) -> DataFrame:
    """Stack several ``key, value`` sources as ``key, tag, value`` rows, repeats kept."""
    parts = [df.select("key", F.lit(tag).alias("tag"), "value") for tag, df in sources.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
