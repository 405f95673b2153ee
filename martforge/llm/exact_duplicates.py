"""Exact duplicates by an exchange of Golomb-coded fingerprints.

Only fingerprints travel at first. Each partition (a sender) sorts those of its
documents and sends every owner its range of values, each value once, as
Golomb-Rice coded gaps of about ten bits. The owner answers with a bitmap of
the values that other senders have too. Only documents that this leaves under
suspicion are then shuffled and compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import materialize

_SPACE = b" \t\n\x0b\x0c\r"
#: Beyond the bits that number the documents, these keep false suspicions under one in 2 ** 8.
SPARE_BITS = 8


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Sorted distinct values as (remainder bits, unary quotients, remainders)."""
    gaps = np.diff(values, prepend=0).astype(np.int64)
    bits = max(0, int(np.log2(max(1.0, 0.69 * gaps.mean())))) if len(gaps) else 0
    unary = np.zeros(int((gaps >> bits).sum()) + len(gaps), bool)
    unary[np.cumsum((gaps >> bits) + 1) - 1] = True
    rest = gaps[:, None] >> np.arange(bits - 1, -1, -1) & 1
    return bits, np.packbits(unary).tobytes(), np.packbits(rest.astype(bool)).tobytes()


def golomb_decode(bits: int, unary: bytes, rest: bytes, size: int) -> np.ndarray:
    """The values that ``golomb_encode`` was given."""
    quotients = np.diff(np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8))), prepend=-1) - 1
    digits = np.unpackbits(np.frombuffer(rest, np.uint8), count=size * bits).reshape(size, bits).astype(np.int64)
    return np.cumsum((quotients << bits) + digits @ (1 << np.arange(bits - 1, -1, -1, dtype=np.int64)))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).fill_null("")
        digests = [hashlib.sha256(t.translate(None, _SPACE)).digest() for t in texts.cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pc.utf8_length(texts).cast(pa.int64()), pa.array(digests, pa.binary())], names=["doc_id", "n_chars", "digest"])


def _messages(batches: Iterator[pa.RecordBatch], bits: int, owners: int) -> Iterator[pa.RecordBatch]:
    """One message of this sender to each owner: the coded values, and what the
    sender keeps of them: its documents by value and how many share each."""
    ids, values = [], []
    for batch in batches:
        heads = np.frombuffer(b"".join(d[:8] for d in batch.column(1).to_pylist()), ">u8")
        ids.append(batch.column(0))
        values.append((heads >> np.uint64(64 - bits)).astype(np.int64))
    if not ids:
        return
    all_values = np.concatenate(values)
    order = np.argsort(all_values, kind="stable")
    all_ids, all_values = pa.chunked_array(ids).combine_chunks().take(pa.array(order)), all_values[order]
    cuts = np.searchsorted(all_values, [(i << bits) // owners for i in range(owners + 1)])
    rows = []
    for owner, (first, last) in enumerate(zip(cuts[:-1], cuts[1:])):
        if first < last:
            distinct, counts = np.unique(all_values[first:last], return_counts=True)
            rice, unary, rest = golomb_encode(distinct - (owner << bits) // owners)
            rows.append({"owner": owner, "sender": TaskContext.get().partitionId(), "bits": rice, "quotients": unary, "remainders": rest,
                         "counts": counts.tolist(), "doc_ids": all_ids[first:last].to_pylist()})
    yield from pa.Table.from_pylist(rows, _MESSAGE).to_batches()


_MESSAGE = pa.schema([("owner", pa.int64()), ("sender", pa.int64()), ("bits", pa.int32()), ("quotients", pa.binary()),
                      ("remainders", pa.binary()), ("counts", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64()))])


def _answers(messages: pa.Table) -> pa.Table:
    """An owner's bitmaps of the values that more than one sender has."""
    rows = messages.to_pylist()
    values = [golomb_decode(r["bits"], r["quotients"], r["remainders"], r["size"]) for r in rows]
    distinct, senders = np.unique(np.concatenate(values), return_counts=True)
    shared = [np.packbits(senders[np.searchsorted(distinct, v)] > 1).tobytes() for v in values]
    return pa.table({"owner": messages["owner"], "sender": messages["sender"], "shared": pa.array(shared, pa.binary())})


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.array(row["counts"])
            shared = np.unpackbits(np.frombuffer(row["shared"], np.uint8), count=len(counts)).astype(bool) | (counts > 1)
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()).filter(pa.array(np.repeat(shared, counts)))], names=["doc_id"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical without their ASCII white space.

    ``docs`` needs doc_id (unique) and text; other columns are ignored. Returns
    one row per document: doc_id, keep_id (the document of the group with the
    most code points in its original text, then the smallest doc_id), group_size,
    kept and text_sha256 of the text without white space. NULL counts as empty,
    so NULL, empty and blank texts form one group. An empty table gives an empty
    result."""
    docs = docs.select("doc_id", "text")
    digests = materialize(docs.mapInArrow(_digests, "doc_id long, n_chars long, digest binary"), "digests")
    bits = min(62, digests.count().bit_length() + SPARE_BITS)
    owners = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    send = partial(_messages, bits=bits, owners=owners)
    messages = materialize(digests.select("doc_id", "digest").mapInArrow(
        send, "owner long, sender long, bits int, quotients binary, remainders binary, counts array<int>, doc_ids array<long>"), "messages")
    answers = (messages.select("owner", "sender", "bits", "quotients", "remainders", F.size("counts").alias("size"))
               .groupBy("owner").applyInArrow(_answers, "owner long, sender long, shared binary"))
    suspects = (messages.select("owner", "sender", "counts", "doc_ids").join(answers, ["owner", "sender"])
                .select("counts", "doc_ids", "shared").mapInArrow(_suspects, "doc_id long"))

    bare = F.translate(F.coalesce("text", F.lit("")), _SPACE.decode(), "")
    same = (docs.join(suspects, "doc_id", "left_semi").groupBy(bare.alias("bare")).agg(F.count(F.lit(1)).alias("group_size"))
            .where("group_size > 1").select(F.unhex(F.sha2("bare", 256)).alias("digest"), "group_size"))
    same = materialize(same, "groups")
    keep = (digests.join(same, "digest").groupBy("digest", "group_size")
            .agg(F.max_by("doc_id", F.struct("n_chars", -F.col("doc_id"))).alias("keep_id")))
    return digests.join(keep, "digest", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
