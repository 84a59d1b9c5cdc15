"""Exact search for the vectors with the highest inner products, by segment statistics.

Each vector is cut into segments, first a few long ones, then more and shorter
ones. Means and deviations of the segments give a lower bound of the distance
between two vectors. With both lengths known, a distance says what the inner
product is, so a row too far away for the scores found so far drops out. Exact
products are taken only of rows that pass the finest bound.

A row of means and deviations is as long as its vector. So the bound needs no
distances: the product of two such rows is the highest that their vectors can have.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.vector_cells import by_length, inner_products, leading, meet, segment_counts, segment_summaries, tiles, usable

TOP = 5


class HighestProducts:
    """Upper bounds of the inner products of queries and rows, level by level."""

    def __init__(self, queries: np.ndarray, rows: np.ndarray):
        self.levels = [tuple(self._summaries(x, n) for x in (queries, rows)) for n in segment_counts(queries.shape[1])]

    @staticmethod
    def _summaries(vectors: np.ndarray, segments: int) -> np.ndarray:
        summaries = np.hstack(segment_summaries(vectors, segments))
        # One more column raises each bound by a billionth of both lengths, for rounding.
        return np.hstack([summaries, 1e-9 ** 0.5 * np.linalg.norm(summaries, axis=1, keepdims=True)])

    def at(self, level: int, i: slice, j) -> np.ndarray:
        queries, rows = self.levels[level]
        return queries[i] @ rows[j].T


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
            top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row id and score of each query's ``top`` rows, its own id left out."""
    highest, found = HighestProducts(queries, rows), []
    for i, slices in tiles(len(queries), len(rows)):
        ids = query_ids[i]
        best = [np.zeros(0, np.int64)] * 3  # query, row id, score
        needed = np.full(len(ids), -np.inf)
        for j in slices:
            other = row_ids[j] != ids[:, None]
            if len(highest.levels) and np.isneginf(needed).any():
                # Scores of the rows that seem best say how high the others must reach.
                promising = np.where(other, highest.at(-1, i, j), -np.inf)
                if promising.shape[1] > top:
                    near = np.argpartition(promising, -top, 1)[:, -top:]
                    scores = inner_products(queries[i], rows[j], np.repeat(np.arange(len(ids)), top), near.ravel())
                    full = np.take_along_axis(other, near, 1).all(1)
                    needed = np.where(full, np.maximum(needed, scores.reshape(-1, top).min(1)), needed)
            places, open_pairs = np.arange(len(rows))[j], other
            for level in range(len(highest.levels)):
                open_pairs &= highest.at(level, i, places) >= needed[:, None] - 1
                left = open_pairs.any(0)
                places, open_pairs = places[left], open_pairs[:, left]
            query, row = np.nonzero(open_pairs)
            scores = inner_products(queries[i], rows[places], query, row)
            high = scores >= needed[query]
            best = [np.concatenate(x) for x in zip(best, (query[high], row_ids[places[row[high]]], scores[high]))]
            kept = leading(best[0], best[2], best[1], top)
            best = [x[kept] for x in best]
            full = np.flatnonzero(np.bincount(best[0], minlength=len(ids)) == top)
            last = np.searchsorted(best[0], full, "right") - 1
            needed[full] = best[2][last]
        found.append((ids[best[0]], best[1], best[2]))
    return tuple(np.concatenate(x) for x in zip(*found))


def search(queries: DataFrame, rows: DataFrame, top: int = TOP) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query, the ``top`` rows by inner product.

    Both have ``vec_id, embedding``. Components count as whole 256ths, rounded
    down. Equal scores rank by ascending ``vec_id``, and a query never finds its
    own id. Rows without an id or vector, or with a component that is null or not
    finite, take no part. Vectors meet those of the same length. Of rows that
    share an id, the one with the least vector counts.
    """

    def search_cell(queries: pa.Table, rows: pa.Table) -> pa.Table:
        other, found = by_length(rows), []
        for length, (table, vectors) in by_length(queries).items():
            if length in other:
                found.append(nearest(vectors, table["vec_id"].to_numpy(), other[length][1],
                                     other[length][0]["vec_id"].to_numpy(), top))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    queries, rows = (usable(df.select(F.col("vec_id").cast("long"), "embedding")) for df in (queries, rows))
    found = meet(queries, rows, search_cell, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))
