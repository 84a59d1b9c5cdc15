"""Lexical and vector searches against plain-Python versions."""

from __future__ import annotations

import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import bag_search, hard_negatives, jobs, segment_search, vector_cells

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}
VECTORS = "vec_id bigint, embedding array<float>, label int, other string"


def _ranked(docs, items, top):
    """Item, rank, document and score by the formula, document by document."""
    found, words = [], [(d, [w.translate(UPPER) for w in TERM.findall(text or "")]) for d, text in docs]
    words = [(d, w) for d, w in words if w]
    total = sum(len(w) for _, w in words)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(w.translate(UPPER) for w in TERM.findall(text or ""))
    held = [(d, len(w), {x: w.count(x) for x in {*w}}) for d, w in words]
    for item, terms in queries.items():
        weights = {t: math.floor(1000 * math.log((2 * len(words) + 2) / (2 * sum(t in h for _, _, h in held) + 1)))
                   for t in terms}
        scored = []
        for d, n, tf in held:
            m = 100 - 50 + 50 * n * len(words) // total
            score = sum(weights[t] * (1000000000 * tf[t] // (1000 * tf[t] + 20 * m)) for t in terms if t in tf)
            if score > 0:
                scored.append((-score, d is None, d or 0, d))
        found += [(item, rank, d, -s) for rank, (s, _, _, d) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("terms_per_block, items_per_tile, cells", [(1_000_000, 256, 4_000_000), (9, 2, 30)])
def test_lexical_search_matches_brute_force(spark, monkeypatch, terms_per_block, items_per_tile, cells):
    monkeypatch.setattr(bag_search, "ITEMS_PER_TILE", items_per_tile)
    monkeypatch.setattr(bag_search, "TERMS_PER_TILE", 4)
    monkeypatch.setattr(bag_search, "CELLS", cells)
    chance = random.Random(3)
    word = lambda: chance.choice(["Ab", "aB", "c3", "d", "\u00e9t\u00c9", "x" * chance.randrange(1, 9), "k"])
    docs = [(i, " ".join(word() for _ in range(chance.randrange(1, 30)))) for i in range(120)]
    # Copies, the same words in another order, and rows without text, words or id.
    docs += [(1000 - i, "c3 d-d AB") for i in range(40)] + [(500 + i, "ab, d c3 D") for i in range(20)]
    docs += [(2000, None), (2001, ""), (2002, "?! ."), (None, "c3 d d ab"), (7, "d"), (7, "d"), (2003, "d " * 50_000)]
    items = [("a", "AB d"), ("b", "\u00e9t\u00c9 nowhere"), ("c", "nowhere"), ("d", None), (None, "k xx"), ("e", "c3"), ("e", "d"), ("f", "")]
    table = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id bigint, text string, score int").repartition(3)
    found = bag_search.search(table, spark.createDataFrame(items, "item_id string, text string"), 25, terms_per_block)
    assert sorted(map(tuple, found.collect()), key=str) == _ranked(docs, items, 25)


def test_lexical_search_of_nothing(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id int, text string"), "item_id int, text string"
    assert bag_search.search(docs, spark.createDataFrame([], none)).count() == 0
    assert bag_search.search(docs.limit(0), spark.createDataFrame([(1, "a")], none)).count() == 0


def _scaled(vector):
    return [math.floor(256 * x) for x in vector]


def _scores(rows, query):
    """Score and id of all rows of the query's length but its own, best first."""
    return sorted((-sum(a * b for a, b in zip(_scaled(query[1]), _scaled(row[1]))), row[0], row[2])
                  for row in rows if row[0] != query[0] and len(row[1]) == len(query[1]))


def _vectors(clusters: int = 6):
    """Vectors in clusters, copies among them, and the odd rows apart."""
    chance, rows = random.Random(5), []
    centres = [[chance.gauss(0, 1) for _ in range(37)] for _ in range(clusters)]
    for i in range(400):
        near = centres[i % clusters]
        rows.append((i, [x + chance.gauss(0, 0.4) for x in near], i // 3 % 4, "x"))
    rows += [(1000 + i, rows[50][1], i % 3, "x") for i in range(30)]
    rows += [(2000 + i, [float(i)], i % 2, "x") for i in range(9)] + [(2050, [], 1, "x"), (2051, [], 1, "x")]
    as_float = lambda v: [struct_float(x) for x in v]
    rows = [(i, as_float(v), label, x) for i, v, label, x in rows]
    odd = [(None, rows[0][1], 1, "x"), (3000, None, 1, "x"), (3050, [float("nan")] * 37, 1, "x"),
           (3100, [float("inf")] + rows[0][1][1:], 1, "x"), (3150, [None] + rows[0][1][1:], 1, None), rows[100]]
    return rows, odd


def struct_float(x: float) -> float:
    """``x`` as it is kept in four bytes."""
    import struct

    return struct.unpack("f", struct.pack("f", x))[0]


@pytest.fixture(params=[2 ** 20, 2000])
def cell_size(monkeypatch, request):
    monkeypatch.setattr(vector_cells, "ROW_COMPONENTS", request.param)
    monkeypatch.setattr(vector_cells, "QUERY_COMPONENTS", request.param // 10)


def test_vector_search_matches_brute_force(spark, cell_size):
    rows, odd = _vectors()
    table = spark.createDataFrame(rows + odd, VECTORS)
    found = segment_search.search(table.filter("vec_id % 50 = 0"), table, 5).collect()
    expected = [(q[0], rank, i, -s) for q in rows if q[0] % 50 == 0 for rank, (s, i, _) in enumerate(_scores(rows, q)[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert segment_search.search(table.limit(0), table).count() == 0


def test_only_scores_that_may_lead_are_ranked(monkeypatch):
    # Of random vectors, bounds leave out few.
    chance, ranked = np.random.default_rng(1), []
    vectors, ids = np.floor(256 * chance.normal(size=(9000, 64))).astype(np.int64), np.arange(9000)
    leading = segment_search.leading
    monkeypatch.setattr(segment_search, "leading", lambda group, *rest: ranked.append(len(group)) or leading(group, *rest))
    query, row, score = segment_search.nearest(vectors[:50], ids[:50], vectors, ids, 5)
    products = vectors[:50] @ vectors.T
    products[ids[:50], ids[:50]] = products.min()
    best = np.argsort(-products, axis=1, kind="stable")[:, :5]
    assert row.reshape(50, 5).tolist() == best.tolist()
    assert score.tolist() == products[query, row].tolist()
    assert sum(ranked) < 50 * 9000 / 5


@pytest.mark.parametrize("largest", [0, 2 ** 10, 2 ** 29])
def test_products_are_exact_for_few_and_many_pairs(largest):
    chance = np.random.default_rng(largest)
    a, b = (chance.integers(-largest, largest, (n, 7), endpoint=True) for n in (30, 40))
    i, j = np.divmod(np.arange(30 * 40), 40)
    expected = [sum(int(x) * int(y) for x, y in zip(a[k], b[m])) for k, m in zip(i, j)]
    for pairs in (slice(0), slice(None, None, 100), slice(None)):
        assert vector_cells.inner_products(a, b, i[pairs], j[pairs]).tolist() == expected[pairs]
    assert vector_cells.inner_products(a[:, :0], b[:, :0], i, j).tolist() == [0] * len(i)


def test_hard_negatives_match_brute_force(spark, cell_size):
    rows, odd = _vectors()
    table = spark.createDataFrame(rows + odd + [(4000, rows[0][1], None, "x")], VECTORS)
    found, expected = hard_negatives.mine(table.filter("vec_id % 50 = 0"), table).collect(), []
    for anchor in (x for x in rows if x[0] % 50 == 0):
        scores = _scores(rows, anchor)
        for positive in [x for x in scores if x[2] == anchor[2]][:5]:
            hard = [x for x in scores if x[2] != anchor[2] and 50 * -positive[0] <= 100 * -x[0] <= 95 * -positive[0]]
            expected += [(anchor[0], positive[1], rank, i, -positive[0], -s) for rank, (s, i, _) in enumerate(hard[:3], 1)]
    assert len(expected) > 50
    assert sorted(map(tuple, found)) == sorted(expected)
    assert hard_negatives.mine(table.limit(0), table).count() == 0


def test_searches_of_whole_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    found = jobs.lexical_search(spark, folder).select(F.col("item_id").cast("string"), "rank", "doc_id", "score")
    assert sorted(map(tuple, found.collect()), key=str) == _ranked(
        docs.select("doc_id", "text").collect(), items.select(F.col("item_id").cast("string"), "text").collect(), 50)
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    expected = [(q[0], rank, i, -s) for q in rows if q[0] % 50 == 0 for rank, (s, i, _) in enumerate(_scores(rows, q)[:5], 1)]
    assert sorted(map(tuple, jobs.vector_search(spark, folder).collect())) == sorted(expected)
