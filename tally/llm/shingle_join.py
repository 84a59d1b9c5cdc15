"""Near-duplicate documents by an exact join of word-shingle sets.

Documents with the same set form a class, which is joined as one. Two classes
link if their sets have a Jaccard similarity of at least 0.75. The join never
lists the pairs of a group of copies:

1. Shingles are counted by hash. A set can only have a partner if three
   quarters of its shingles also stand elsewhere, which few sets fulfil.
2. In order of rarity, linked sets must share one of their first shingles. Sets
   that share such a shingle come into one block, unless they differ too much in
   size or have too many shingles of their own to link with any that hold it.
3. In a block, a set's overlaps with all others are counted at once. Sets are left
   out that cannot reach the needed overlap, or that it is joined to already.

Blocks beyond a size are cut into slices. Every slice is first joined with one
slice of its block, which brings most copies together. Only sets that still
stand apart from the block's largest component then meet all the others. A
task's memory is bounded, no link is lost, and a large group of near copies
takes work in proportion to its size.

Shingles that stand in a hundredth of all sets would bring those sets into one
task. They are known to be shared, so they go straight to the sets that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.components import components
from tally.llm.tables import stored

WORDS = 5
PERCENT = 75
SHINGLES_PER_BUCKET = 4_000_000
SHINGLES_AT_ONCE = 1_000_000  # that a task holds before it hands them on
SETS_PER_SLICE = 2048
BITS_SHARE = 32  # shingles in one of so many sets of a block are bits; those take less memory than the sets
COMMON_SHARE = 0.01
MOST_COMMON = 100_000  # further common shingles are looked for like all others
_FACTOR = 0x9E3779B97F4A7C15


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles.

    A shorter text is one shingle; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    if not width:
        return hashes
    found = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        found = (found ^ (found >> np.uint64(29))) * np.uint64(_FACTOR) + hashes[k:len(words) - width + 1 + k]
    return np.unique(found)


def _class_of(found: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).astype(np.int64))


def _common(sets: list[np.ndarray]) -> pa.RecordBatch:
    """One row on the shingles that stand in many of the sets, with the number of sets and of all their shingles."""
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    many = counts >= max(2, COMMON_SHARE / 2 * len(sets))
    nothing, size = pa.nulls(1, pa.int64()), pa.array([sum(map(len, sets))], pa.int64())
    return pa.RecordBatch.from_arrays(
        [nothing, nothing, size, nothing, pa.array([values[many].astype(np.int64)], pa.list_(pa.int64())),
         pa.array([counts[many]], pa.list_(pa.int64())), pa.array([len(sets)], pa.int64())], _SIGNED)


_SIGNED = ["doc_id", "text_key", "n_shingles", "class", "common", "counts", "sets"]


def document_classes(docs: DataFrame) -> tuple[DataFrame, np.ndarray, int]:
    """``doc_id, text_key, n_shingles, class`` of each row, the sorted most common shingles, and a number of shingles.

    ``class`` is null without words. The number counts a class once for each task that meets it.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        sets: list[np.ndarray] = []
        for batch in batches:
            sizes, classes = [], []
            for text in batch.column(2).to_pylist():
                found = shingles(text)
                name = _class_of(found) if len(found) else None
                sizes.append(len(found))
                classes.append(name)
                if name is not None and name not in seen:
                    seen.add(name)
                    sets.append(found)
            nothing = [pa.nulls(len(batch), x) for x in (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                                              pa.array(classes, pa.int64()), *nothing], _SIGNED)
            if sum(map(len, sets)) >= SHINGLES_AT_ONCE:
                yield _common(sets)
                sets = []
        if sets:
            yield _common(sets)

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    signed = stored(rows.mapInArrow(sign, "doc_id bigint, text_key bigint, n_shingles bigint, class bigint, "
                                          "common array<bigint>, counts array<bigint>, sets bigint"), "document-classes")
    many = signed.filter("sets is not null")
    met, size = many.agg(F.coalesce(F.sum("sets"), F.lit(0)), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    common = (many.select(F.explode(F.arrays_zip("common", "counts")).alias("x")).groupBy("x.common")
              .agg(F.sum("x.counts").alias("n")).filter(F.col("n") >= COMMON_SHARE * met)
              .orderBy(F.desc("n"), "common").limit(MOST_COMMON))
    return (signed.filter("sets is null").select(*_SIGNED[:4]),
            np.sort(np.array([x.common for x in common.collect()], np.int64).view(np.uint64)), size)


def _postings(docs: DataFrame, buckets: int, common: np.ndarray) -> DataFrame:
    """The classes' shingles by bucket, packed: shingles, classes, shingles per class.

    Common shingles stand as their place in ``common``, in the negative buckets,
    which are dealt by class.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        sets: list[np.ndarray] = []
        classes: list[int] = []

        def flush() -> pa.RecordBatch:
            found, names = np.concatenate(sets), np.array(classes, "<i8")
            owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
            bucket = ((found >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            if len(common):
                place = np.minimum(np.searchsorted(common, found), len(common) - 1)
                known = common[place] == found
                bucket[known] = -1 - names[owner[known]] % buckets
                found[known] = place[known]
            order = np.argsort(bucket, kind="stable")
            found, owner, bucket = found[order].astype("<u4"), owner[order], bucket[order]
            rows = []
            for a, b in _runs(bucket):
                owners, counts = np.unique(owner[a:b], return_counts=True)
                rows.append((int(bucket[a]), found[a:b].tobytes(), names[owners].tobytes(),
                             counts.astype("<u4").tobytes()))
            sets.clear()
            classes.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), *[pa.binary()] * 3))],
                ["bucket", "shingles", "classes", "lengths"])

        size = 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found = shingles(text)
                name = _class_of(found) if len(found) else None
                if name is None or name in seen:
                    continue
                seen.add(name)
                sets.append(found)
                classes.append(name)
                size += len(found)
                if size >= SHINGLES_AT_ONCE:
                    yield flush()
                    size = 0
        if sets:
            yield flush()

    return docs.select("text").mapInArrow(post, "bucket bigint, shingles binary, classes binary, lengths binary")


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal values."""
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)])) if len(values) else []


def _column(rows: dict, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name]), kind)


def _shared(table: pa.Table, buckets: int) -> pa.Table:
    """Of one bucket, the shingles that stand in several classes, packed by group of classes."""
    rows = table.select(["shingles", "classes", "lengths"]).to_pydict()
    bucket = table["bucket"][0].as_py()
    names, owner = np.unique(_column(rows, "classes", "<i8"), return_inverse=True)
    pairs = _column(rows, "shingles", "<u4").astype(np.uint64)
    pairs <<= np.uint64(32)
    pairs |= np.repeat(owner.astype(np.uint32), _column(rows, "lengths", "<u4"))
    del rows, table
    pairs.sort()
    if len(pairs):  # a class comes once from each task that met it
        pairs = pairs[np.insert(pairs[1:] != pairs[:-1], 0, True)]
    found = (pairs >> np.uint64(32)).astype("<u4")
    owner = pairs.astype(np.uint32)
    del pairs
    count = np.full(len(found), 2 ** 32 - 1, "<u4")
    if bucket >= 0:
        starts = np.flatnonzero(np.insert(found[1:] != found[:-1], 0, True)) if len(found) else found
        classes_with = np.diff(np.append(starts, len(found))).astype("<u4")
        count = np.repeat(classes_with, classes_with)
        several = count > 1
        found, owner, count = found[several], owner[several], count[several]
    part = names % buckets
    place = np.empty(len(names), np.int32)
    place[np.lexsort((names, part))] = np.arange(len(names), dtype=np.int32)
    order = np.argsort(place[owner], kind="stable")
    found, owner, count = found[order], owner[order], count[order]
    packed = []
    for a, b in _runs(part[owner]):
        starts = [x for x, _ in _runs(owner[a:b])]
        packed.append((int(part[owner[a]]), max(bucket, -1), found[a:b].tobytes(), names[owner[a:b][starts]].tobytes(),
                       np.diff([*starts, b - a]).astype("<u4").tobytes(), count[a:b].tobytes()))
    return pa.Table.from_arrays(
        [pa.array(x, t) for x, t in zip(zip(*packed) if packed else [()] * 6, [pa.int64()] * 2 + [pa.binary()] * 4)],
        ["part", "bucket", "shingles", "classes", "lengths", "counts"])


def _by_class(table: pa.Table) -> pa.Table:
    """The shared shingles of each class of a group, and in how many classes each stands."""
    rows = table.to_pydict()
    found, count = (_column(rows, name, "<u4") for name in ("shingles", "counts"))
    owner = np.repeat(_column(rows, "classes", "<i8"), _column(rows, "lengths", "<u4"))
    found = found + np.repeat(np.array(rows["bucket"]) << 32, [len(x) // 4 for x in rows["shingles"]])
    order = np.argsort(owner, kind="stable")
    found, owner, count = found[order], owner[order], count[order]
    starts = [a for a, _ in _runs(owner)]
    offsets = pa.array([*starts, len(owner)], pa.int32())
    return pa.table({"class": pa.array(owner[starts]),
                     "shingles": pa.ListArray.from_arrays(offsets, pa.array(found)),
                     "counts": pa.ListArray.from_arrays(offsets, pa.array(count.astype(np.int64)))})


class Overlaps:
    """How many shingles the sets of a block share with each other.

    ``shingles`` holds the sets one after another, ``lengths`` their sizes. A
    shingle that many sets hold is a bit of each set, so that one pass over the
    bits counts it for all sets. The others have lists of the sets that hold them.
    """

    def __init__(self, shingles: np.ndarray, lengths: np.ndarray):
        self._sets, owner = len(lengths), np.repeat(np.arange(len(lengths)), lengths)
        _, place, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        self.shared = np.bincount(owner[counts[place] > 1], minlength=self._sets)
        many = counts >= max(2, self._sets / BITS_SHARE)
        bit = (np.cumsum(many) - 1)[place]
        here = many[place]
        self._bits = np.zeros((self._sets, -(-int(many.sum()) // 64)), np.uint64)
        np.bitwise_or.at(self._bits, (owner[here], bit[here] >> 6), np.uint64(1) << (bit[here] & 63).astype(np.uint64))
        listed = (counts[place] > 1) & ~here
        place, owner = place[listed], owner[listed]
        self._holders = owner[np.argsort(place, kind="stable")]
        ends = np.cumsum(np.where(many | (counts == 1), 0, counts))
        self._lists, self._ends, self._counts = place, ends, counts
        self._starts = np.searchsorted(owner, np.arange(self._sets + 1))

    def of(self, i: int, others: np.ndarray) -> np.ndarray:
        """The number of shingles that set ``i`` shares with each of ``others``."""
        found = np.bitwise_count(self._bits[others] & self._bits[i]).sum(1, dtype=np.int64)
        lists = self._lists[self._starts[i]:self._starts[i + 1]]
        if len(lists):
            holders = [self._holders[b - n:b] for b, n in zip(self._ends[lists].tolist(), self._counts[lists].tolist())]
            found += np.bincount(np.concatenate(holders), minlength=self._sets)[others]
        return found


def linked_sets(names: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, lengths: np.ndarray,
                joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same sets as all links of similar sets do.

    ``sizes`` count shingles outside the block too. Sets with the same number in
    ``joined`` are known to be joined.
    """
    overlaps, group = Overlaps(shingles, lengths), np.unique(joined, return_inverse=True)[1]
    # The largest size, times PERCENT, of a set that a set can link to.
    reach = (100 + PERCENT) * overlaps.shared - PERCENT * sizes
    for i in range(len(names) - 1):
        others = i + 1 + np.flatnonzero((group[i + 1:] != group[i]) & (PERCENT * sizes[i + 1:] <= reach[i])
                                        & (reach[i + 1:] >= PERCENT * sizes[i]))
        if len(others):
            linked = others[(100 + PERCENT) * overlaps.of(i, others) >= PERCENT * (sizes[i] + sizes[others])]
            if len(linked):
                group[np.isin(group, group[linked])] = group[i]
    _, first, group = np.unique(group, return_index=True, return_inverse=True)
    rest = np.flatnonzero(first[group] != np.arange(len(names)))
    return names[rest], names[first[group[rest]]]


def _join_slices(table: pa.Table) -> pa.Table:
    shingles, lengths = pc.list_flatten(table["shingles"]), pc.list_value_length(table["shingles"])
    a, b = linked_sets(*(x.to_numpy() for x in (table["class"], table["n_shingles"], shingles, lengths, table["joined"])))
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _meet(sets: DataFrame, dealt: DataFrame) -> DataFrame:
    """Join the sets of each cell; ``dealt`` has ``class, joined, component`` and the class's ``cells``."""
    rows = sets.select("class", "n_shingles", "shingles").join(dealt.withColumn("cell", F.explode("cells")).drop("cells"), "class")
    return rows.groupBy("component", "cell").applyInArrow(_join_slices, "a bigint, b bigint")


def _block_links(sets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Links between the sets of each block (``class, component``)."""
    def slice_of(count: str) -> F.Column:
        return F.pmod(F.xxhash64("class"), F.col(count)).cast("int")

    slices = blocks.groupBy("component").agg(F.ceil(F.count("*") / SETS_PER_SLICE).cast("int").alias("slices"))
    dealt = blocks.join(slices, "component").withColumn("own", slice_of("slices"))
    every = F.expr("transform(sequence(0, slices - 1), x -> struct(0 as rest, x as own))")
    here = F.array(F.struct(F.lit(0).alias("rest"), "own"))
    links = stored(_meet(sets, dealt.select("class", F.col("class").alias("joined"), "component",
                                            F.when(F.col("own") == 0, every).otherwise(here).alias("cells"))), "links")
    large = dealt.filter("slices > 2")
    if large.isEmpty():
        return links

    joined = components(links).select(F.col("node").alias("class"), F.col("component").alias("joined"))
    state = large.join(joined, "class", "left").withColumn("joined", F.coalesce("joined", "class"))
    largest = (state.groupBy("component", "joined").count().groupBy("component")
               .agg(F.max_by("joined", F.struct("count", "joined")).alias("largest"), F.sum("count").alias("all"),
                    F.max("count").alias("most"))
               .filter(F.col("all") > F.col("most"))
               .select("component", "largest", F.ceil((F.col("all") - F.col("most")) / SETS_PER_SLICE).cast("int")
                       .alias("rests")))
    state = state.join(largest, "component").withColumn("rest", slice_of("rests"))
    others = F.expr("transform(sequence(0, rests - 1), x -> struct(x as rest, own))")
    every = F.expr("transform(sequence(0, slices - 1), x -> struct(rest, x as own))")
    return links.union(_meet(sets, state.select(
        "class", "joined", "component",
        F.when(F.col("joined") == F.col("largest"), others).otherwise(F.array_union(others, every)).alias("cells"))))


def class_links(docs: DataFrame, classes: DataFrame, common: np.ndarray, size: int) -> DataFrame:
    """``a, b``: links that connect the classes as all their links do; takes what :func:`document_classes` returns."""
    total = classes.groupBy("class").agg(F.first("n_shingles").alias("n_shingles")).filter("class is not null")
    buckets = max(1, -(-size // SHINGLES_PER_BUCKET))  # every task hands on the classes it meets, copies or not
    packed = "bucket bigint, shingles binary, classes binary, lengths binary, counts binary"
    shared = (_postings(docs, buckets, common).groupBy("bucket")
              .applyInArrow(lambda table: _shared(table, buckets), f"part bigint, {packed}")
              .groupBy("part").applyInArrow(_by_class, "class bigint, shingles array<bigint>, counts array<bigint>"))
    sets = stored(shared.join(total, "class").filter(100 * F.size("shingles") >= PERCENT * F.col("n_shingles")),
                  "shingle-sets")

    # Shingles of no other class are rarest, so they use up the first places.
    first_places = (f"cast(size(shingles) - ceil({PERCENT} * n_shingles / 100) + 1 as int)")
    reach = (100 + PERCENT) * F.size("shingles") - PERCENT * F.col("n_shingles")
    rare = sets.select("class", (PERCENT * F.col("n_shingles")).alias("size"), reach.alias("reach"), F.explode(F.expr(
        f"slice(array_sort(arrays_zip(counts, shingles)), 1, {first_places})")["shingles"]).alias("shingle"))
    meeting = rare.groupBy("shingle").agg(F.min(F.struct("size", "class")).alias("least"), F.max("reach").alias("most"),
                                          F.count("*").alias("n")).filter("n > 1")
    able = rare.join(meeting, "shingle").filter("least.size <= reach and size <= most")
    blocks = components(able.select(F.col("class").alias("a"), F.col("least.class").alias("b")))
    return _block_links(sets, blocks.withColumnRenamed("node", "class"))


def _grouped(docs: DataFrame) -> DataFrame:
    """The columns of :func:`near_duplicates`, and the component's smallest class; null without words."""
    classes, common, size = document_classes(docs)
    joined = components(class_links(docs, classes, common, size)).withColumnRenamed("node", "class")
    members = classes.groupBy("class").agg(F.min("doc_id").alias("least")).filter("class is not null")
    members = members.join(joined, "class", "left").withColumn("component", F.coalesce("component", "class"))
    least = members.groupBy("component").agg(F.min("least").alias("component_id"))
    named = members.join(least, "component").select("class", "component", "component_id")
    return classes.join(named, "class", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "component")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id`` for each row of ``doc_id, text``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included. Rows without words are linked with nothing. Rows without an id are
    linked but name no component. ``text_key`` tells rows that share an id apart.
    """
    return _grouped(docs).drop("component")


def one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id names their component, each once, with all columns.

    Where no row of a component has an id, the one with the smallest text key
    stays. Rows without words stay.
    """
    nameless = F.when(F.col("doc_id").isNull(), F.col("component"))
    kept = (_grouped(docs).filter(F.col("component_id").eqNullSafe(F.col("doc_id")))
            .groupBy(F.col("doc_id").alias("kept_id"), nameless.alias("nameless"),
                     F.when(nameless.isNull(), F.col("text_key")).alias("own_key"))
            .agg(F.min("text_key").alias("kept_key"))
            .select("kept_id", "kept_key", (F.col("kept_id").isNotNull() | F.col("nameless").isNotNull()).alias("once")))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"))
    found = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key")))
    return found.filter("once").dropDuplicates(["id", "key"]).union(found.filter("not once")).select("row.*")
