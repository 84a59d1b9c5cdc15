"""Token id files in which any token can be read without decoding a block.

Ids are split into chunks of eight bits. The lowest chunks of all ids form
level 0; ids that need more go on to level 1, and so on. At each level a bit per
chunk says whether the id goes on, and a directory holds the number of such bits
before every 512th. The place of an id's next chunk is the number of set bits
before it, so one id costs one look-up per level.

A file holds whole documents in order: their ids (the table's keys), the number
of tokens before each, and the levels.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.storage import new_file_name, open_for_reading, write_bytes
from tally.llm.tables import stored
from tally.llm.token_ids import ID_BYTES, encoder_for
from tally.session import work_path

MAGIC = b"TIDS0001"
CHUNK_BITS = 8
RANK_BITS = 512
_HEADER = "<8sQQI"


def encode_ids(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per level: the chunks, the packed continuation bits, the rank directory."""
    levels, rest = [], ids.astype("<u4")
    while len(rest) or not levels:
        more = rest >> CHUNK_BITS
        goes_on = more > 0
        bits = np.packbits(goes_on, bitorder="little")
        padded = np.zeros(-(-max(1, len(rest)) // RANK_BITS) * RANK_BITS // 8, np.uint8)
        padded[:len(bits)] = bits
        set_bits = np.bitwise_count(padded).reshape(-1, RANK_BITS // 8).sum(axis=1)
        ranks = np.concatenate([[0], np.cumsum(set_bits)]).astype("<u8")
        levels.append(((rest & 0xFF).astype(np.uint8), padded, ranks))
        rest = more[goes_on]
    return levels


def file_parts(keys: list[int | None], documents: list[bytes]) -> Iterator[bytes]:
    """The bytes of a file of documents, given as packed ids."""
    ids = np.frombuffer(b"".join(documents), "<u4")
    levels = encode_ids(ids)
    yield struct.pack(_HEADER, MAGIC, len(documents), len(ids), len(levels))
    yield np.array([key is None for key in keys], np.uint8).tobytes()
    yield np.array([key or 0 for key in keys], "<i8").tobytes()
    yield np.cumsum([0, *(len(x) // ID_BYTES for x in documents)]).astype("<u8").tobytes()
    for chunks, bits, ranks in levels:
        yield struct.pack("<Q", len(chunks))
        yield from (chunks.tobytes(), bits.tobytes(), ranks.tobytes())


class IdFile:
    """An open file: ``token(i)``, ``ids(first, last)``, ``keys`` and ``starts``."""

    def __init__(self, data: bytes):
        magic, documents, self.n_tokens, n_levels = struct.unpack_from(_HEADER, data)
        if magic != MAGIC:
            raise ValueError("not a token id file")
        at = struct.calcsize(_HEADER)

        def take(kind, count):
            nonlocal at
            found = np.frombuffer(data, kind, count, at)
            at += found.nbytes
            return found

        missing, keys = take(np.uint8, documents), take("<i8", documents)
        self.keys = [None if gone else key for gone, key in zip(missing.tolist(), keys.tolist())]
        self.starts = take("<u8", documents + 1).tolist()
        self.levels = []
        for _ in range(n_levels):
            count = int(take("<u8", 1)[0])
            blocks = -(-max(1, count) // RANK_BITS)
            self.levels.append((take(np.uint8, count), take(np.uint8, blocks * RANK_BITS // 8),
                                take("<u8", blocks + 1)))

    @staticmethod
    def _rank(level, at: int) -> int:
        """Ids of the level before ``at`` that go on."""
        _, bits, ranks = level
        block, inside = divmod(at, RANK_BITS)
        if not inside:
            return int(ranks[block])
        first, (whole, rest) = block * RANK_BITS // 8, divmod(inside, 8)
        count = int(ranks[block]) + int(np.bitwise_count(bits[first:first + whole]).sum())
        return count + (int(bits[first + whole]) & ((1 << rest) - 1)).bit_count()

    def token(self, at: int) -> int:
        """The id at one position, from one chunk per level."""
        if not 0 <= at < self.n_tokens:
            raise IndexError(at)
        found = 0
        for number, level in enumerate(self.levels):
            found |= int(level[0][at]) << CHUNK_BITS * number
            if not level[1][at // 8] >> at % 8 & 1:
                break
            at = self._rank(level, at)
        return found

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids from ``first`` up to but not including ``last``."""
        found = np.zeros(last - first, "<u4")
        places = np.arange(last - first)
        for number, level in enumerate(self.levels):
            if not len(places):
                break
            found[places] |= level[0][first:last].astype("<u4") << np.uint32(CHUNK_BITS * number)
            bits = np.unpackbits(level[1][first // 8:-(-last // 8)], bitorder="little")
            places = places[bits[first % 8:first % 8 + last - first].astype(bool)]
            first = self._rank(level, first)
            last = first + len(places)
        return found


def write_id_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2,
                   tokens_per_file: int = 4_000_000) -> DataFrame:
    """Tokenize ``doc_id, text`` and write the ids in ascending ``doc_id`` order.

    Returns one row per file: its path, documents and tokens, and the tokens in
    all files before it. Null texts are empty documents with only the end id.
    Null keys come first; rows with equal keys stand in order of a hash of
    their text.
    """
    end = end_id.to_bytes(ID_BYTES, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, documents, size = encoder_for(tokenizer_file), [], [], 0
        number = TaskContext.get().partitionId() << 32

        def flush():
            nonlocal number, size
            path = new_file_name(folder, ".ids")
            write_bytes(path, file_parts(keys, documents))
            row = pa.RecordBatch.from_pydict(
                {"number": [number], "path": [path], "documents": [len(keys)], "tokens": [size]})
            number, size = number + 1, 0
            keys.clear()
            documents.clear()
            return row

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                keys.append(key)
                documents.append(ids)
                size += len(ids) // ID_BYTES
                if size >= tokens_per_file:
                    yield flush()
        if keys:
            yield flush()

    ordered = (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie"))
    files = stored(ordered.select("doc_id", "text").mapInArrow(
        write, "number bigint, path string, documents bigint, tokens bigint"), "id-files")
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_documents(files: DataFrame) -> DataFrame:
    """The documents of id files: key, tokens before it, and its packed ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_for_reading(row["path"]) as file:
                    found = IdFile(file.read())
                for at in range(0, len(found.keys), 1024):
                    starts = found.starts[at:at + 1025]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(found.keys[at:at + 1024], pa.int64()),
                        pa.array([row["start"] + x for x in starts[:-1]], pa.int64()),
                        pa.array([found.ids(a, b).tobytes() for a, b in zip(starts, starts[1:])], pa.binary()),
                    ], ["doc_id", "start", "ids"])

    tasks = max(1, files.count())
    return files.select("path", "start").repartition(tasks).mapInArrow(
        read, "doc_id bigint, start bigint, ids binary")


def id_file_report(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the documents' ids, read them back and report what the files hold."""
    folder = work_path(docs.sparkSession, "token-ids")
    return read_documents(write_id_files(docs, folder, tokenizer_file)).select(
        "doc_id", "start", (F.octet_length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
