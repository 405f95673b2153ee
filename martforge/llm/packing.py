"""Packing documents into training sequences by bounded-space best fit.

Each partition packs its pieces online: a piece goes to the open sequence with
the least free space that still holds it. A fixed number of sequences is open
at a time; a bitset over the amounts of free space finds the best fit, and the
fullest sequence is closed first when another must be opened.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.tokens import encoder
from martforge.session import materialize

END_ID = 0


class OpenSequences:
    """The sequences of one partition that still have room."""

    def __init__(self, length: int, most_open: int) -> None:
        self.length, self.most_open = length, most_open
        self.by_free: dict[int, list[int]] = {}
        self.free_sizes = self.open = self.started = 0

    def _take(self, free: int) -> int:
        same = self.by_free[free]
        sequence = same.pop()
        if not same:
            self.free_sizes ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of ``size`` tokens."""
        fitting = self.free_sizes >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.most_open:
                self._take((self.free_sizes & -self.free_sizes).bit_length() - 1)
            free, sequence = self.length, self.started
            self.started += 1
        if free > size:
            self.by_free.setdefault(free - size, []).append(sequence)
            self.free_sizes |= 1 << free - size
            self.open += 1
        return sequence, self.length - free


def _cut(batches: Iterator[pa.RecordBatch], path: str, length: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            rows = []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                ids = encoder(path).encode(text) + np.array(END_ID, "<u4").tobytes()
                for piece, start in enumerate(range(0, len(ids), 4 * length)):
                    own = ids[start : start + 4 * length]
                    rows.append((doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own), own if with_ids else None))
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PIECE.types)], schema=_PIECE)


_PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("ids", pa.binary())])


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = 2048, with_ids: bool = False) -> DataFrame:
    """Each document's token ids, ended by id 0 and cut after every ``length``
    tokens: doc_id, piece (from 0), start, length, ids_crc32 and, if asked for,
    ids (little-endian unsigned 32-bit). NULL and empty texts have the end id
    alone. Other columns of ``docs`` are ignored."""
    cut = partial(_cut, path=tokenizer_file, length=length, with_ids=with_ids)
    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def _place(batches: Iterator[pa.RecordBatch], length: int, most_open: int) -> Iterator[pa.RecordBatch]:
    sequences, base = OpenSequences(length, most_open), TaskContext.get().partitionId() << 40
    for batch in batches:
        places = [sequences.place(size) for size in batch.column("length").to_pylist()]
        columns = [pa.array([base + s for s, _ in places], pa.int64()), pa.array([o for _, o in places], pa.int64())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "sequence_id", "offset"])


def pack(pieces: DataFrame, length: int = 2048, most_open: int = 2048, sequences_each: int = 8192) -> DataFrame:
    """Add sequence_id and offset to pieces of at most ``length`` tokens.

    ``pieces`` needs length and columns that tell rows apart; all its columns
    are returned. Sequences have no gaps. A task fills about ``sequences_each``
    of them, so that the few it leaves half empty don't count. Its rows come in
    an order drawn from their values, so a repeated task packs them alike."""
    pieces = materialize(pieces, "pieces")
    total = pieces.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    keys = [c for c in pieces.columns if c != "ids"]
    drawn = F.xxhash64(*keys)
    dealt = pieces.repartition(total // (length * sequences_each) + 1, drawn).sortWithinPartitions(drawn, *keys)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(partial(_place, length=length, most_open=most_open), f"{fields}, sequence_id long, offset long")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves, from placed pieces with ids: sequence_id,
    doc_ids in their order, and ids as one binary value."""
    rows = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate("pieces", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"]))
    return (placed.groupBy("sequence_id").agg(rows.alias("pieces"))
            .select("sequence_id", F.col("pieces.doc_id").alias("doc_ids"), ids.alias("ids")))
