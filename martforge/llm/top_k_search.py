"""Exact top-k search by inner product, with MaxScore.

A term is a dimension with a sign, and its posting list holds the vectors whose
component has that sign. What a term can add to a score is bounded by its largest
component. Terms that together can't lift a vector to the k-th best score are
non-essential: only vectors in the list of another, essential term are candidates.
The non-essential terms are then probed in turn, the strongest first, for the
candidates that can still compete.

Vectors are packed into shards and queries into blocks of bounded size. Every
shard meets every block once, and the best of all shards are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
BLOCK_ROWS = 256


def grid_components(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and x, the components as integers: floor(scale * c).

    Left out: rows whose vec_id or vector is NULL, or whose vector holds a
    component that is NULL, not finite or beyond a long."""
    wrong = "exists(embedding, c -> c IS NULL OR isnan(c) OR abs(c) > 1e16D)"
    return vectors.select("vec_id", "embedding").where(f"vec_id IS NOT NULL AND embedding IS NOT NULL AND NOT {wrong}").selectExpr(
        "vec_id", f"transform(embedding, c -> floor({scale} * CAST(c AS DOUBLE))) AS x")


def _pack(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Rows of up to ``rows`` vectors each: ids, and components padded with zeros."""
    def packed(ids: list, vectors: list) -> pa.RecordBatch:
        matrix = np.zeros((len(ids), max(map(len, vectors))), np.int64)
        for row, vector in zip(matrix, vectors):
            row[: len(vector)] = vector
        return pa.RecordBatch.from_arrays([pa.array([np.array(ids, np.int64).tobytes()], pa.binary()), pa.array([matrix.tobytes()], pa.binary())],
                                          names=["ids", "matrix"])

    ids, vectors = [], []
    for batch in batches:
        ids += batch.column(0).to_pylist()
        vectors += [v.values.to_numpy(zero_copy_only=False) for v in batch.column(1)]
        while len(ids) >= rows:
            yield packed(ids[:rows], vectors[:rows])
            ids, vectors = ids[rows:], vectors[rows:]
    if ids:
        yield packed(ids, vectors)


class Shard:
    """Vectors with, for every dimension and sign, the largest component and who has that sign."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        if (ids[1:] == ids[:-1]).any():
            rows = np.unique(np.column_stack([ids, vectors]), axis=0)
            ids, vectors = rows[:, 0], rows[:, 1:]
        self.ids, self.columns = ids, np.ascontiguousarray(vectors.T)
        self.peaks = {1: np.maximum(self.columns.max(1), 0), -1: np.maximum(-self.columns.min(1), 0)}
        self.postings = {1: self.columns > 0, -1: self.columns < 0}

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the k best vectors but the query's own, ties to the smaller id."""
        terms = np.flatnonzero(query)
        bounds = np.where(query > 0, self.peaks[1], self.peaks[-1]) * np.abs(query)
        terms = terms[np.argsort(bounds[terms], kind="stable")]
        reach = np.cumsum(bounds[terms])
        found, threshold = np.arange(len(self.ids)), None
        if len(terms) and len(found) > 4 * k:
            # The vectors strongest in the strongest term give a first k-th best score.
            strongest = self.columns[terms[-1]] * np.sign(query[terms[-1]])
            seeds = np.argpartition(strongest, len(strongest) - 4 * k)[-4 * k :]
            seeds = seeds[self.ids[seeds] != query_id]
            if len(seeds) >= k:
                threshold = np.partition(query @ self.columns[:, seeds], len(seeds) - k)[len(seeds) - k]
        # Vectors found only by the first terms stay below the threshold.
        split = 0 if threshold is None or threshold <= 0 else int(np.searchsorted(reach, threshold))
        if split:
            member = np.zeros(len(self.ids), bool)
            for term in terms[split:]:
                member |= self.postings[1 if query[term] > 0 else -1][term]
            found = np.flatnonzero(member)
        scores = query[terms[split:]] @ self.columns[terms[split:]][:, found]
        for at in range(split - 1, -1, -1):
            able = scores + reach[at] >= threshold
            found, scores = found[able], scores[able]
            scores = scores + query[terms[at]] * self.columns[terms[at], found]
        own = self.ids[found] != query_id
        found, scores = found[own], scores[own]
        if len(found) > k:
            able = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            found, scores = found[able], scores[able]
        order = np.lexsort((found, -scores))[:k]
        return found[order], scores[order]


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    last, shard = None, None
    for batch in batches:
        for ids, matrix, query_ids, queries in zip(*batch.columns):
            if last is None or ids != last:
                own = np.frombuffer(ids.as_py(), np.int64)
                last, shard = ids, Shard(own, np.frombuffer(matrix.as_py(), np.int64).reshape(len(own), -1))
            query_ids = np.frombuffer(query_ids.as_py(), np.int64)
            queries = np.frombuffer(queries.as_py(), np.int64).reshape(len(query_ids), -1)
            # A component that one side lacks counts as zero.
            width = len(shard.columns)
            queries = np.pad(queries[:, :width], ((0, 0), (0, max(0, width - queries.shape[1]))))
            largest = float(np.abs(queries).max(initial=0)) * float(np.abs(shard.columns).max(initial=0))
            if largest * max(width, 1) >= 2**62:
                raise OverflowError("inner products of these vectors exceed a long")
            found = [shard.best(i, q, k) for i, q in zip(query_ids.tolist(), queries)]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(query_ids, [len(at) for at, _ in found])),
                pa.array(shard.ids[np.concatenate([at for at, _ in found])]), pa.array(np.concatenate([s for _, s in found]).astype(np.int64))],
                names=["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k vectors with the largest inner product for every query: query_id,
    rank (from 1), vec_id and score; all vectors where there are fewer.

    Both tables need vec_id and x, integers; shorter vectors count as filled up
    with zeros. A query never finds vectors with its own vec_id. Repeated rows
    count once. Scores that a long can't hold are an error."""
    shards = vectors.select("vec_id", "x").mapInArrow(partial(_pack, rows=shard_rows), "ids binary, matrix binary")
    blocks = queries.select("vec_id", "x").distinct().mapInArrow(partial(_pack, rows=block_rows), "query_ids binary, queries binary")
    # A grid of tasks: a shard goes to all tasks of its row, a block to all of its
    # column. There are more rows than columns, since queries are the smaller side.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = max(1, math.isqrt(tasks // 50))
    rows = -(-tasks // columns)
    shards = shards.selectExpr("*", f"pmod(xxhash64(ids), {rows}) AS row", f"explode(sequence(0L, {columns - 1}L)) AS column")
    blocks = blocks.selectExpr("*", f"explode(sequence(0L, {rows - 1}L)) AS row", f"pmod(xxhash64(query_ids), {columns}) AS column")
    # Copies of the blocks are many times what they were packed from, so their size is
    # underestimated: without the hint they would be broadcast through Spark's driver.
    found = shards.join(blocks.hint("merge"), ["row", "column"]).select("ids", "matrix", "query_ids", "queries").mapInArrow(
        partial(_search, k=k), "query_id long, vec_id long, score long").distinct()
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
