"""Ranked lexical search that scores equal documents once.

Only words of the queries matter for a score, so every document is cut down to
its bag: which query words it holds, and how often. A document's score depends
on its bag and on its length weight alone. Documents with the same bag and
weight form a class, found by hash and confirmed by comparing the bags. A class
is scored once, and its members then take their ranks in ascending order of id.

The weight of a word falls with the number of documents that hold it. The score
of a word grows with its occurrences, the less the longer the document is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.decontaminate import words_of
from tally.llm.tables import stored

TOP = 50
TERMS_PER_BLOCK = 1_000_000
ITEMS_PER_TILE = 256
TERMS_PER_TILE = 65_536  # sums over so many words are exact in floating point
CELLS = 4_000_000
NO_ID = 2 ** 63 - 1


def _blocks(items: DataFrame, limit: int) -> Iterator[dict[str | None, set[bytes]]]:
    """The words of each item, in blocks of about ``limit`` words; at least one, maybe empty, block."""
    block, size, any_yet = {}, 0, False
    rows = items.groupBy(F.col("item_id").cast("string").alias("item")).agg(F.collect_list("text").alias("texts"))
    for item, texts in rows.toLocalIterator():
        block[item] = {word for text in texts for word in words_of(text)}
        size += len(block[item])
        if size >= limit:
            yield block
            block, size, any_yet = {}, 0, True
    if block or not any_yet:
        yield block


def _bags(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, bag`` of each document with words: pairs of a word's number and its occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, bags = [], []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                known = np.array([x for x in map(numbers.get, words) if x is not None], np.int64)
                bags.append(np.stack(np.unique(known, return_counts=True), 1).astype("<u4").tobytes())
                sizes.append(len(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())],
                                             ["doc_id", "n", "bag"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id bigint, n bigint, bag binary")
    return stored(rows.filter("n > 0"), "bags")


def _pairs(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of packed bags: the row, word and occurrences of each pair."""
    packed = bags.to_pylist()
    pairs = np.frombuffer(b"".join(packed), "<u4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(packed)), [len(x) // 8 for x in packed]), pairs[:, 0], pairs[:, 1]


def _documents_with(bags: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each word stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(_pairs(batch.column(0))[1], minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "df"])

    found = bags.select("bag").mapInArrow(count, "term bigint, df bigint").groupBy("term").agg(F.sum("df").alias("df"))
    table, counts = found.toArrow(), np.zeros(terms, np.int64)
    counts[table["term"].to_numpy()] = table["df"].to_numpy()
    return counts


class ItemScores:
    """Scores of bags for items, in tiles of items and words."""

    def __init__(self, terms_of_items: list[np.ndarray], weights: np.ndarray):
        self.weights, self.tiles = weights, []
        for start in range(0, len(terms_of_items), ITEMS_PER_TILE):
            held = terms_of_items[start:start + ITEMS_PER_TILE]
            item, terms = np.repeat(np.arange(len(held)), [len(x) for x in held]), np.concatenate(held)
            parts, used = [], np.unique(terms)
            for first in range(0, len(used), TERMS_PER_TILE):
                columns = used[first:first + TERMS_PER_TILE]
                inside = (terms >= columns[0]) & (terms <= columns[-1])
                holds = np.zeros((len(columns), len(held)))
                holds[np.searchsorted(columns, terms[inside]), item[inside]] = 1
                parts.append((columns, holds))
            self.tiles.append((start, len(held), parts))

    def of(self, bags: pa.Array, m: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """First row, first item and the scores (rows by items) of each tile."""
        row, term, tf = _pairs(bags)
        value = self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[row]))
        for first_item, items, parts in self.tiles:
            step = max(1, CELLS // max([items, *(len(columns) for columns, _ in parts)]))
            for first in range(0, len(m), step):
                a, b = np.searchsorted(row, (first, first + step))
                scores = np.zeros((min(step, len(m) - first), items), np.int64)
                for columns, holds in parts:
                    place = np.minimum(np.searchsorted(columns, term[a:b]), len(columns) - 1)
                    used = columns[place] == term[a:b]
                    values = np.zeros((len(scores), len(columns)))
                    values[row[a:b][used] - first, place[used]] = value[a:b][used]
                    scores += (values @ holds).astype(np.int64)
                yield first, first_item, scores


def _best_members(scores: np.ndarray, members: list[list[int]], top: int, least_score: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``top`` documents of classes that start with their smallest ids."""
    order = np.flatnonzero(scores >= least_score)
    if len(order) > top:  # no class past the top ones holds a document that ranks
        order = order[scores[order] >= np.partition(scores[order], -top)[-top]]
    least = np.array([members[i][0] for i in order], np.int64)
    order = order[np.lexsort((least, -scores[order]))][:top]
    ids = np.array([x for i in order for x in members[i]], np.int64)
    scored = np.repeat(scores[order], [len(members[i]) for i in order])
    best = np.lexsort((ids, -scored))[:top]
    return ids[best], scored[best]


def _search_block(docs: DataFrame, block: dict[str | None, set[bytes]], top: int) -> DataFrame:
    """``item, doc_id, score``: documents that may rank for an item, the best ones included."""
    words = sorted({word for held in block.values() for word in held})
    numbers = {word: i for i, word in enumerate(words)}
    names = list(block)
    bags = _bags(docs, numbers)
    n_docs, n_terms = bags.agg(F.count("*"), F.sum("n")).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                        for df in _documents_with(bags, len(words)).tolist()], np.int64)

    m = F.expr(f"cast(50 + cast(50 * n as decimal(20, 0)) * {n_docs} div {n_terms or 1} as bigint)")
    rows = bags.filter(F.length("bag") > 0).select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), m.alias("m"), "bag")
    same = Window.partitionBy("m", "bag")
    classes = (rows.withColumn("place", F.row_number().over(same.orderBy("doc_id"))).filter(F.col("place") <= top)
               .groupBy("m", "bag").agg(F.array_sort(F.collect_list("doc_id")).alias("members")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ItemScores([np.array(sorted(numbers[x] for x in block[name]), np.int64) for name in names], weights)
        needed = [1] * len(names)  # what a document must score to rank among those of this task
        for batch in batches:
            members = batch.column(2).to_pylist()
            for first, first_item, scores in scorer.of(batch.column(1), batch.column(0).to_numpy()):
                best = [_best_members(column, members[first:first + len(scores)], top, needed[first_item + i])
                        for i, column in enumerate(scores.T)]
                for i, (ids, scored) in enumerate(best):
                    if len(ids) == top:
                        needed[first_item + i] = int(scored[-1])
                items = [names[first_item + i] for i, (ids, _) in enumerate(best) for _ in range(len(ids))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(items, pa.string()), pa.array(np.concatenate([x for x, _ in best])),
                     pa.array(np.concatenate([x for _, x in best]))], ["item", "doc_id", "score"])

    return classes.mapInArrow(score, "item string, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, terms_per_block: int = TERMS_PER_BLOCK) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` rows of ``doc_id, text`` for each of ``item_id, text``.

    Only scores above 0 rank; equal scores rank by ascending id, rows without an
    id last. Repeated rows of ``docs`` each have a rank. Rows of ``items`` that
    share an id are one item with all their words. Null texts have no words.
    Items are searched for in blocks of about ``terms_per_block`` words, so
    their number never has to fit one task.
    """
    found = None
    for block in _blocks(items, terms_per_block):
        part = _search_block(docs, block, top)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select(F.col("item").cast(items.schema["item_id"].dataType).alias("item_id"), "rank",
                    F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
