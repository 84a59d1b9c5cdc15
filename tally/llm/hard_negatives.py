"""Hard negatives: rows of another label that score nearly as high as a positive.

Each vector is cut into segments, and the mean and deviation of every segment
are stored. The product of two vectors lies within the products of their
deviations around the products of their means. Pairs whose range misses what is
looked for drop out. The others are looked at in shorter segments, and only
those that remain are multiplied exactly.

A first search finds each anchor's positives, a second one its negatives, whose
scores must lie between two shares of the positive's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.tables import stored
from tally.llm.vector_cells import by_length, inner_products, leading, meet, segment_counts, segment_summaries, tiles, usable

POSITIVES = 5
NEGATIVES = 3
LEAST_PERCENT, MOST_PERCENT = 50, 95


class ProductRanges:
    """Lower and upper bounds of inner products, level by level."""

    def __init__(self, anchors: np.ndarray, rows: np.ndarray):
        self.levels = [(segment_summaries(anchors, n), segment_summaries(rows, n))
                       for n in segment_counts(anchors.shape[1])]

    def remaining(self, i: slice, j: slice, open_pairs: np.ndarray, low: np.ndarray,
                  high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the open pairs, those whose product may lie between ``low`` and ``high`` of the anchor."""
        places = np.arange(j.start, j.start + open_pairs.shape[1])
        for (means, spreads), (row_means, row_spreads) in self.levels:
            middle = means[i] @ row_means[places].T
            reach = spreads[i] @ row_spreads[places].T
            reach += 1 + 1e-9 * (np.abs(middle) + reach)  # for rounding
            open_pairs = open_pairs & (middle + reach >= low[:, None]) & (middle - reach <= high[:, None])
            left = open_pairs.any(0)
            places, open_pairs = places[left], open_pairs[:, left]
        anchor, row = np.nonzero(open_pairs)
        return anchor, places[row]


def _lowest_kept(group: np.ndarray, score: np.ndarray, groups: int, top: int) -> np.ndarray:
    """The last score of each group that has ``top`` rows, else minus infinity; groups are in order."""
    full = np.flatnonzero(np.bincount(group, minlength=groups) == top)
    lowest = np.full(groups, -np.inf)
    lowest[full] = score[np.searchsorted(group, full, "right") - 1]
    return lowest


def best_in_windows(anchors: np.ndarray, allowed, rows: np.ndarray, row_ids: np.ndarray, owner: np.ndarray,
                    low: np.ndarray, high: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window, row id and score of the ``top`` highest scores inside each window.

    Window ``w`` holds the scores of anchor ``owner[w]`` from ``low[w]`` to
    ``high[w]``; ``owner`` ascends. ``allowed(i, j)`` says which pairs count.
    """
    ranges, found = ProductRanges(anchors, rows), [[np.zeros(0, np.int64)] * 3]
    for i, slices in tiles(len(anchors), len(rows)):
        a, b = np.searchsorted(owner, (i.start, i.stop))
        if a == b:
            continue
        own, needed = owner[a:b] - i.start, low[a:b].astype(np.float64)
        count = min(i.stop, len(anchors)) - i.start
        windows = np.searchsorted(own, np.arange(count + 1))
        best = [np.zeros(0, np.int64)] * 3
        for j in slices:
            least, most = np.full(count, np.inf), np.full(count, -np.inf)
            np.minimum.at(least, own, needed)
            np.maximum.at(most, own, high[a:b])
            anchor, row = ranges.remaining(i, j, allowed(i, j), least, most)
            scores = inner_products(anchors[i], rows[j], anchor, row - j.start)
            # Each pair goes to all windows of its anchor.
            times = np.diff(windows)[anchor]
            pair = np.repeat(np.arange(len(anchor)), times)
            window = windows[anchor][pair] + np.arange(len(pair)) - np.repeat(np.cumsum(times) - times, times)
            inside = (scores[pair] >= needed[window]) & (scores[pair] <= high[a:b][window])
            pair, window = pair[inside], window[inside]
            best = [np.concatenate(x) for x in zip(best, (window, row_ids[row[pair]], scores[pair]))]
            kept = leading(best[0], best[2], best[1], top)
            best = [x[kept] for x in best]
            needed = np.maximum(needed, _lowest_kept(best[0], best[2], b - a, top))
        found.append([best[0] + a, best[1], best[2]])
    return tuple(np.concatenate(x) for x in zip(*found))


def _in_cells(search, columns: tuple[str, ...]):
    """``search`` for the anchors and rows of each vector length in a cell."""

    def search_cell(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        other, found = by_length(rows), [[np.zeros(0, np.int64)] * len(columns)]
        for length, (table, vectors) in by_length(anchors).items():
            if length in other:
                found.append(search(table, vectors, *other[length]))
        return pa.table(dict(zip(columns, (pa.array(np.concatenate(x)) for x in zip(*found)))))

    return search_cell


def positives(anchors: DataFrame, rows: DataFrame, top: int = POSITIVES) -> DataFrame:
    """``anchor_id, positive_id, positive_score``: each anchor's ``top`` other rows of its label."""

    def search(table: pa.Table, vectors: np.ndarray, others: pa.Table, other_vectors: np.ndarray) -> list[np.ndarray]:
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        row_ids, row_labels = others["vec_id"].to_numpy(), others["label"].to_numpy()
        everything = np.full(len(ids), np.inf)
        anchor, row, score = best_in_windows(
            vectors, lambda i, j: (labels[i][:, None] == row_labels[j]) & (ids[i][:, None] != row_ids[j]),
            other_vectors, row_ids, np.arange(len(ids)), -everything, everything, top)
        return [ids[anchor], row, score]

    found = meet(anchors, rows, _in_cells(search, ("anchor_id", "positive_id", "positive_score")),
                 "anchor_id bigint, positive_id bigint, positive_score bigint")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= top).drop("place")


def mine(anchors: DataFrame, rows: DataFrame, n_positives: int = POSITIVES, n_negatives: int = NEGATIVES,
         least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both have ``vec_id, embedding, label``. For each anchor and each of its
    positives, the ``n_negatives`` highest-scoring rows of another label whose
    score lies between the two shares of the positive's. A positive with a score
    below 0 has none. Scores are inner products of components in whole 256ths,
    rounded down; equal scores rank by ascending ``vec_id``. Rows without an id,
    label or vector, or with a component that is null or not finite, take no
    part. Vectors meet those of the same length. Of rows that share an id, the one
    with the least vector counts.
    """
    anchors, rows = (usable(df.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("long")))
                     .filter("label is not null") for df in (anchors, rows))
    found = stored(positives(anchors, rows, n_positives), "positives")
    pairs = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("positive_id").alias("positives"), F.collect_list("positive_score").alias("scores"))

    def search(table: pa.Table, vectors: np.ndarray, others: pa.Table, other_vectors: np.ndarray) -> list[np.ndarray]:
        labels, row_labels = table["label"].to_numpy(), others["label"].to_numpy()
        known, scores = table["positives"].to_pylist(), np.concatenate(table["scores"].to_pylist()).astype(np.int64)
        owner, positive = np.repeat(np.arange(len(known)), [len(x) for x in known]), np.concatenate(known).astype(np.int64)
        window, row, score = best_in_windows(
            vectors, lambda i, j: labels[i][:, None] != row_labels[j], other_vectors, others["vec_id"].to_numpy(),
            owner, -(-least_percent * scores // 100), most_percent * scores // 100, n_negatives)
        return [table["vec_id"].to_numpy()[owner[window]], positive[window], row, scores[window], score]

    columns = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
    negatives = meet(anchors.join(pairs, "vec_id"), rows, _in_cells(search, columns),
                     ", ".join(f"{name} bigint" for name in columns))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (negatives.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n_negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
