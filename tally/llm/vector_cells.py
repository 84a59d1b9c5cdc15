"""Searches that let blocks of query vectors meet parts of all vectors.

Queries are dealt into blocks and all rows into parts, both of bounded size, by a
hash of the id. Each block meets each part in one task, as matrices.
Components are scaled to whole numbers, so that scores are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
QUERY_COMPONENTS = 2 ** 20
ROW_COMPONENTS = 2 ** 19
DENSE = 16  # if more than one in so many pairs is asked for, a product of matrices is cheaper


def usable(rows: DataFrame) -> DataFrame:
    """Rows with an id and a vector whose components are all finite numbers."""
    return rows.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
                       & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))


def meet(queries: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Call ``search`` with every block of ``queries`` and every part of ``rows``."""
    blocks, parts = (max(1, -(-(df.agg(F.sum(F.size("embedding"))).first()[0] or 0) // most))
                     for df, most in ((queries, QUERY_COMPONENTS), (rows, ROW_COMPONENTS)))

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return (df.toDF(*df.columns)  # columns of its own, as both sides may come from one table
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .repartition(blocks * parts, "block", "part").groupBy("block", "part"))

    return dealt(queries, "block", blocks, "part", parts).cogroup(
        dealt(rows, "part", parts, "block", blocks)).applyInArrow(search, schema)


def by_length(table: pa.Table) -> dict[int, tuple[pa.Table, np.ndarray]]:
    """For each vector length, the rows in order of id and their scaled vectors.

    Of rows that share an id, the one with the least vector, then label, counts.
    """
    table = table.combine_chunks()
    lengths, found = pc.list_value_length(table["embedding"]).to_numpy(), {}
    for length in np.unique(lengths).tolist():
        rows = table.filter(pa.array(lengths == length))
        flat = pc.list_flatten(rows["embedding"]).to_numpy().astype(np.float64)
        vectors = np.floor(SCALE * flat).astype(np.int64).reshape(len(rows), length)
        labels = [rows["label"].to_numpy()] if "label" in rows.column_names else []
        order = np.lexsort((*labels, *vectors.T[::-1], rows["vec_id"].to_numpy()))
        ids = rows["vec_id"].to_numpy()[order]
        order = order[np.insert(ids[1:] != ids[:-1], 0, True)]
        found[length] = rows.drop_columns(["embedding"]).take(pa.array(order)), vectors[order]
    return found


def leading(group: np.ndarray, score: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores of each group, ties by smaller id."""
    order = np.lexsort((ids, -score, group))
    ordered = group[order]
    first = np.searchsorted(ordered, ordered)
    return order[np.arange(len(order)) - first < top]


def inner_products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, step: int = 65_536) -> np.ndarray:
    """Exact products of the pairs ``a[i], b[j]``."""
    if len(i) * DENSE > len(a) * len(b):
        left, right = a.astype(np.float64), b.astype(np.float64)
        if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * a.shape[1] < 2 ** 53:  # no sum is rounded
            return (left @ right.T)[i, j].astype(np.int64)
    parts = [np.einsum("ij,ij->i", a[i[k:k + step]], b[j[k:k + step]]) for k in range(0, len(i), step)]
    return np.concatenate([np.zeros(0, np.int64), *parts])


def segment_counts(length: int) -> list[int]:
    """Numbers of segments from coarse to fine; the finest segments hold two components."""
    return [x for x in (length // 16, length // 4, length // 2) if x]


def segment_summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, each times the root of the segment's length."""
    starts = np.linspace(0, vectors.shape[1], segments + 1).astype(int)
    sizes, values = np.diff(starts), vectors.astype(np.float64)
    mean = np.add.reduceat(values, starts[:-1], 1) / sizes
    spread = np.add.reduceat((values - np.repeat(mean, sizes, 1)) ** 2, starts[:-1], 1)
    return mean * np.sqrt(sizes), np.sqrt(spread)


def tiles(queries: int, rows: int, most_queries: int = 256, most_rows: int = 4096) -> Iterator[tuple[slice, list[slice]]]:
    """Slices of the queries, each with the slices of all rows."""
    for a in range(0, queries, most_queries):
        yield slice(a, a + most_queries), [slice(b, b + most_rows) for b in range(0, rows, most_rows)]
