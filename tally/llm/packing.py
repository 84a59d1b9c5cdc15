"""Fixed-length training sequences from whole documents, with no padding.

Documents are tokenized and closed with an end id. Full-length parts become
sequences of their own; what is left of each document waits in a pool. Each
further sequence starts with the longest waiting piece, and a subset-sum table
over the waiting lengths, kept as the bits of one integer, finds the pieces
that come closest to filling the rest. A gap that remains is filled by cutting
one more piece. Every task packs its own documents, so nothing is shuffled. Its
last tokens, too few for a sequence, are cut at powers of two, which need no
padding either.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import deque
from collections.abc import Iterator, Sized
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.token_ids import ID_BYTES, encoder_for

PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                   ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                   ("offset", pa.int64())])
PIECE_SQL = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
             "sequence_id bigint, offset bigint")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * ID_BYTES
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + length, ids=self.ids[at:])


def closest_lengths(lengths: list[int], waiting: dict[int, Sized], room: int) -> dict[int, int]:
    """How many pieces of which length fill ``room`` best without exceeding it.

    ``lengths`` is sorted and ``waiting`` has the pieces of each. Bit i of ``reached`` says that some
    pieces add up to i.
    """
    reached, within, steps = 1, (1 << (room + 1)) - 1, []
    for at in range(bisect_right(lengths, room) - 1, -1, -1):
        length = lengths[at]
        steps.append((length, reached))
        for _ in range(min(len(waiting[length]), room // length)):
            more = (reached | reached << length) & within
            if more == reached:
                break
            reached = more
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


class Packer:
    """Takes pieces and gives sequences, each a list of pieces."""

    def __init__(self, capacity: int, pool_size: int = 4096):
        self.capacity, self.pool_size = capacity, pool_size
        self._lengths: list[int] = []
        self._pieces: dict[int, deque[Piece]] = {}
        self._waiting = self._tokens = 0

    def _put(self, piece: Piece) -> None:
        if piece.length not in self._pieces:
            insort(self._lengths, piece.length)
            self._pieces[piece.length] = deque()
        self._pieces[piece.length].append(piece)
        self._waiting += 1
        self._tokens += piece.length

    def _take(self, length: int) -> Piece:
        piece = self._pieces[length].popleft()
        if not self._pieces[length]:
            del self._pieces[length]
            self._lengths.remove(length)
        self._waiting -= 1
        self._tokens -= length
        return piece

    def _sequence(self) -> list[Piece]:
        pieces = [self._take(self._lengths[-1])]
        room = self.capacity - pieces[0].length
        chosen = closest_lengths(self._lengths, self._pieces, room) if room else {}
        for length, count in chosen.items():
            pieces += [self._take(length) for _ in range(count)]
            room -= length * count
        while room:
            piece = self._take(self._lengths[-1])
            if piece.length > room:
                piece, rest = piece.cut(room)
                self._put(rest)
            pieces.append(piece)
            room -= piece.length
        return pieces

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        while document.length >= self.capacity:
            full, document = document.cut(self.capacity)
            yield [full]
        if document.length:
            self._put(document)
        if self._waiting >= self.pool_size:
            while self._waiting > self.pool_size // 2 and self._tokens >= self.capacity:
                yield self._sequence()

    def finish(self) -> Iterator[list[Piece]]:
        while self._tokens >= self.capacity:
            yield self._sequence()
        while self._tokens:
            room, pieces = 1 << (self._tokens.bit_length() - 1), []
            while room:
                piece = self._take(self._lengths[-1])
                if piece.length > room:
                    piece, rest = piece.cut(room)
                    self._put(rest)
                pieces.append(piece)
                room -= piece.length
            yield pieces


def packed_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack rows of ``doc_id, text`` into sequences of ``capacity`` tokens.

    One row per piece: the document and the number of its ids before the piece,
    the ids as little-endian 32-bit integers, the sequence and the place in it.
    A null or empty text is a document of only the end id. Repeated rows are
    packed as often as they stand there.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = encoder_for(tokenizer_file), Packer(capacity)
        end = end_id.to_bytes(ID_BYTES, "little")
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def place(sequences):
            nonlocal sequence
            for pieces in sequences:
                offset = 0
                for piece in pieces:
                    rows.append((piece.doc_id, piece.start, piece.length, piece.ids, piece.doc_tokens,
                                 sequence, offset))
                    offset += piece.length
                sequence += 1

        def batch():
            out = pa.RecordBatch.from_arrays(
                [pa.array(x, f.type) for x, f in zip(zip(*rows), PIECE)], schema=PIECE)
            rows.clear()
            return out

        for documents in batches:
            for doc_id, text in zip(documents.column(0).to_pylist(), documents.column(1)):
                ids = encoder.encode(text.as_py()) + end
                place(packer.add(Piece(doc_id, 0, ids, len(ids) // ID_BYTES)))
                if len(rows) >= 4096:
                    yield batch()
        place(packer.finish())
        if rows:
            yield batch()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECE_SQL)


def packing_report(docs: DataFrame, tokenizer_file: str, capacity: int = 1024) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    return packed_pieces(docs, tokenizer_file, capacity).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
