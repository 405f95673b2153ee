"""Token ids of documents in ORC files.

A row holds a document's ids as integers, which ORC stores in run-length coded
stripes. Rows are in ascending order of doc_id over all files; row indexes and
Bloom filters on doc_id let a reader skip the stripes and row groups that can't
hold the documents it looks for, and stripes are read in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.tokens import encoder

END_ID = 0
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(32 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    end, before = np.array(END_ID, "<u4").tobytes(), 0
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            ids = [encoder(path).encode(text) + end for text in part.column(1).to_pylist()]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(before + ends[:-1]), tokens], names=["doc_id", "file_start", "tokens"])
            before += int(ends[-1])


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode whole texts, end each with id 0 and write them to a new folder.

    ``docs`` needs doc_id and text; other columns are ignored. NULL and empty
    texts have the end id alone. file_start counts the ids that its task has written
    before a document."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(partial(_encode, path=tokenizer_file), "doc_id long, file_start long, tokens array<int>")
     .write.options(**ORC_OPTIONS).orc(path))


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """doc_id, file_start and tokens; of ``doc_ids`` alone if given, for which
    only the row groups that may hold them are read."""
    rows = spark.read.schema("doc_id long, file_start long, tokens array<int>").orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column(3)
        ends, ids = tokens.offsets.to_numpy(), tokens.values.to_numpy().astype("<i4", copy=False)
        sums = [zlib.crc32(ids[first:last]) for first, last in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
            names=["doc_id", "file_start", "file", "n_tokens", "ids_crc32"])


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Where each document stands in the stream of all ids, read from the
    files: doc_id, start, n_tokens and ids_crc32."""
    rows = (read_tokens(spark, path).select("doc_id", "file_start", F.col("_metadata.file_name").alias("file"), "tokens")
            .mapInArrow(_checksums, "doc_id long, file_start long, file string, n_tokens long, ids_crc32 long"))
    sizes = (read_tokens(spark, path).groupBy(F.col("_metadata.file_name").alias("file"))
             .agg(F.min_by(F.struct("doc_id", "file_start"), F.col("file_start")).alias("first"), (F.max(F.col("file_start") + F.size("tokens")) - F.min("file_start")).alias("size")))
    before = F.expr("coalesce(sum(size) over (order by first.doc_id nulls first, file rows between unbounded preceding and 1 preceding), 0)")
    return (rows.join(sizes.select("file", (before - F.col("first.file_start")).alias("before")), "file")
            .select("doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32"))
