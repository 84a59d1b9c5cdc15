"""Benchmark passages in documents, by multi-pattern search over words.

Texts are lower-cased and cut into words of ASCII letters, digits and any
other non-ASCII characters. Every ten consecutive words of a benchmark item are
a pattern. The search looks at the last words of a window first: a table says
how far the window can move before those words could end a pattern, so most
positions are never looked at. Where the shift is zero, the hash of the window
picks the pattern it is compared with word by word.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
WINDOWS_PER_BLOCK = 500_000
BLOCK = 2  # words whose shift is looked up together

_ALNUM = (string.ascii_lowercase + string.digits).encode()
_TO_WORDS = bytes(b if b >= 0x80 or b in _ALNUM else 0x20
                  for b in (c + 32 if 0x41 <= c <= 0x5A else c for c in range(256)))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_WORDS).split()


class PatternSearch:
    """Finds patterns of one length; ``items`` belong to each pattern."""

    def __init__(self, length: int):
        self.length, self.block = length, min(BLOCK, length)
        self.skip = length - self.block + 1
        self.shifts: dict[tuple, int] = {}
        self.ending: dict[tuple, dict[tuple, set]] = {}

    def add(self, pattern: tuple, item) -> None:
        for end in range(self.block, self.length + 1):
            block = pattern[end - self.block:end]
            self.shifts[block] = min(self.shifts.get(block, self.skip), self.length - end)
        self.ending.setdefault(pattern[-self.block:], {}).setdefault(pattern, set()).add(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """Start and items of each occurrence."""
        end, last, block, shifts, skip = self.length, len(words), self.block, self.shifts, self.skip
        while end <= last:
            key = tuple(words[end - block:end])
            shift = shifts.get(key, skip)
            if shift:
                end += shift
                continue
            start = end - self.length
            window = tuple(words[start:end])
            if items := self.ending[key].get(window):
                yield start, items
            end += 1


def searches_for(items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW) -> list[PatternSearch]:
    """Searches for all windows of the items; a shorter item is one window."""
    by_length: dict[int, PatternSearch] = {}
    for item, words in items:
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            search = by_length.setdefault(length, PatternSearch(length))
            search.add(tuple(words[start:start + length]), item)
    return list(by_length.values())


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items in blocks of about ``limit`` windows; at least one, maybe empty, block."""
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = words_of(text)
        block.append((item, words))
        size += len(words)
        if size >= limit:
            yield block
            block, size = [], 0
    if block or not size:
        yield block


def _hits(text: Column, searches: list[PatternSearch]) -> Column:
    kind = pa.struct([("n_words", pa.int64()), ("hit", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])

    @F.arrow_udf("struct<n_words:bigint,hit:array<int>,items:array<string>>")
    def hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for text in texts.to_pylist():
                words, hit, items = words_of(text), set(), set()
                for search in searches:
                    for start, owners in search.find(words):
                        hit.update(range(start, start + search.length))
                        items |= owners
                items.discard(None)
                out.append({"n_words": len(words), "hit": sorted(hit), "items": sorted(items)})
            yield pa.array(out, kind)

    return hits.asNondeterministic()(text)


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                        into: str = "found", windows_per_block: int = WINDOWS_PER_BLOCK) -> DataFrame:
    """Add column ``into``: number of words, positions of hit words, items found.

    The benchmark is searched for in blocks of ``windows_per_block`` patterns,
    so that its size never has to fit one worker; between blocks the documents
    are written and read again. A null text has no words. Items without words
    are never found, and items without an id hit words but are not listed.
    """
    from tally.llm.tables import stored

    for number, block in enumerate(_blocks(benchmark, windows_per_block)):
        new = _hits(F.col(text), searches_for(block))
        if number == 0:
            docs = docs.withColumn(into, new)
            continue
        docs = stored(docs, "benchmark-hits").withColumn(f"{into}_more", new)
        old, more = F.col(into), F.col(f"{into}_more")
        docs = docs.withColumn(into, F.struct(
            old["n_words"].alias("n_words"),
            F.array_union(old["hit"], more["hit"]).alias("hit"),
            F.array_union(old["items"], more["items"]).alias("items"))).drop(f"{into}_more")
    return docs


def contamination_report(docs: DataFrame, benchmark: DataFrame,
                         windows_per_block: int = WINDOWS_PER_BLOCK) -> DataFrame:
    """Hit words and found items of each row of ``doc_id, text``."""
    found = with_benchmark_hits(docs.select("doc_id", "text"), benchmark,
                                windows_per_block=windows_per_block)
    n_hit = F.size("found.hit").cast("long")
    return found.select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("found.items")).cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows without any benchmark passage, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return with_benchmark_hits(rows, benchmark).filter(F.size("found.hit") == 0).select("row.*")
