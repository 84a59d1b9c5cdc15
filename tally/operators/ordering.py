"""Orderings, top-k reports and exact row positions at scale.

``row_number()`` over a window with no partition, or partitioned by a hot
key, moves every row of that window into one task. The position helpers here
number rows exactly without that: the rows are range-partitioned on the full
sort key (so a hot key spans several tasks), each task counts its rows, the
small table of counts gives every task its starting number, and the rows get
``start + index within task``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.joins import fits_broadcast
from tally.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def desc_as_text(c: str) -> Column:
    """Descending order of a value's decimal text, so "9" sorts before "13"."""
    return F.col(c).cast("string").desc()


def length_then_key(c: str, length: Column) -> list[Column]:
    """Shorter keys first, ties in byte order."""
    return [length.asc(), F.col(c).asc()]


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, optionally numbered from 1.

    Planned as a per-task top-k followed by a merge of at most ``k`` rows per
    task, so no task sees more than its own input and k rows.
    """
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    # The window sees only the k rows that survived the limit.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def _indexed(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    ordered = (df.repartitionByRange(partitions, *order) if partitions
               else df.repartitionByRange(*order))
    ordered = ordered.sortWithinPartitions(*order)
    indexed = ordered.select(
        "*", F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id()
         .bitwiseAND(F.lit((1 << _ROW_BITS) - 1))).alias("_idx"))
    # Positions must not change if part of the plan is recomputed after an
    # executor loss; a reliable checkpoint pins the partition assignment.
    ensure_checkpoint_dir(df.sparkSession)
    return indexed.checkpoint(eager=True)


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Number all rows from 1 in ``order`` without moving them to one task."""
    indexed = _indexed(df, order, partitions)
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task, so this window is small.
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    # One row per task of the checkpointed data: a proven bound, so broadcast.
    joined = indexed.join(F.broadcast(starts), "_part")
    return (joined.withColumn(name, (F.col("_start") + F.col("_idx") + 1).cast("bigint"))
            .drop("_part", "_idx", "_start"))


def with_position_within(df: DataFrame, group: list[str], order: list[Column],
                         name: str = "position", partitions: int | None = None) -> DataFrame:
    """Number the rows of each group from 1 in ``order``, skew-safe.

    A group larger than a task is split across consecutive tasks by the range
    partitioning; the counts per (task, group) then give each piece its start.
    """
    full_order = [F.col(g).asc() for g in group] + order
    indexed = _indexed(df, full_order, partitions)
    pieces = indexed.groupBy("_part", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    # At most one row per task and group, so a group's window stays small.
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    keys = [f"_key{i}" for i in range(len(group))]
    starts = pieces.select(F.col("_part").alias("_spart"),
                           *[F.col(g).alias(k) for g, k in zip(group, keys)], "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    # Null-safe on the group columns: a null group is a group like any other.
    condition = [indexed["_part"] == starts["_spart"]] + [
        indexed[g].eqNullSafe(starts[k]) for g, k in zip(group, keys)]
    # Pin the small table of starts so the check below and the join read it
    # instead of aggregating the numbered rows again. Broadcast it when its
    # size proves small; otherwise join on (task, group), which has no hot
    # key because the range partitioning split them.
    starts = starts.checkpoint(eager=True)
    if fits_broadcast(starts):
        starts = F.broadcast(starts)
    joined = indexed.join(starts, condition)
    position = F.col("_start") + (F.col("_idx") - F.col("_first")) + 1
    return (joined.withColumn(name, position.cast("bigint"))
            .drop("_part", "_spart", "_idx", "_start", "_first", *keys))
