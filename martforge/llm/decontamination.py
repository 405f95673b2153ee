"""Benchmark passages inside documents, by a prefix-filtered set join.

A document is contaminated where it repeats a window of consecutive words of a
benchmark item. A window is a set of short word shingles. To contain it, a text
must contain all of them, so one shingle, the window's prefix, is enough to find
every candidate; the shingle that is rarest in the documents leaves the fewest.
Its place in the window fixes where the window would start, which must lie
inside the text with room for the whole window. There the words are compared.

The documents are never shuffled. The benchmark is worked through in blocks of
bounded size, each of which is sent to all executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.words import LETTERS_AND_DIGITS, Words, blocks, read_words, text_bytes

SHINGLE_WORDS = 3
FILTER_BITS = 22


@dataclass
class Shingles:
    """Sorted shingle fingerprints of one length, with a filter for quick misses."""

    words_each: int
    hashes: np.ndarray

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self._slots(self.hashes)] = True

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(positions in the words, indexes of the shingle that stands there)"""
        windows, inside = words.windows(self.words_each)
        at = np.flatnonzero(self.maybe[self._slots(windows)] & inside)
        found = np.searchsorted(self.hashes, windows[at])
        found[found == len(self.hashes)] = 0
        real = self.hashes[found] == windows[at]
        return at[real], found[real]


@dataclass
class Windows:
    """Distinct benchmark windows of one length, and the items that have them."""

    words: np.ndarray
    items: list[list[str]]

    @property
    def shingle_words(self) -> int:
        return min(SHINGLE_WORDS, self.words.shape[1])

    def shingles(self) -> np.ndarray:
        """Fingerprints by window and place."""
        count, length = self.words.shape
        windows, _ = Words(self.words.ravel(), np.arange(0, self.words.size + 1, length)).windows(self.shingle_words)
        places = np.arange(count)[:, None] * length + np.arange(length - self.shingle_words + 1)
        return windows[places]


class Prefixes:
    """The windows of one length by the shingle that is rarest in the documents."""

    def __init__(self, windows: Windows, counts: dict[int, int]) -> None:
        self.windows, hashes = windows, windows.shingles()
        often = np.array([[counts.get(h, 0) for h in row] for row in hashes.view(np.int64).tolist()])
        self.place = often.argmin(axis=1)
        prefix = hashes[np.arange(len(hashes)), self.place]
        self.order = np.argsort(prefix, kind="stable")
        distinct, self.first, self.size = np.unique(prefix[self.order], return_index=True, return_counts=True)
        self.shingles = Shingles(windows.shingle_words, distinct)

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(position of the first word, window) of every occurrence."""
        at, found = self.shingles.find(words)
        sizes = self.size[found]
        nth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        window = self.order[np.repeat(self.first[found], sizes) + nth]
        start, length = np.repeat(at, sizes) - self.place[window], self.windows.words.shape[1]
        text = np.searchsorted(words.bounds, np.repeat(at, sizes), "right") - 1
        fits = (start >= words.bounds[text]) & (start + length <= words.bounds[text + 1])
        start, window = start[fits], window[fits]
        equal = (words.hashes[start[:, None] + np.arange(length)] == self.windows.words[window]).all(axis=1)
        return start[equal], window[equal]


def item_windows(rows: list[tuple[str | None, str | None]], window_words: int) -> list[Windows]:
    """The distinct windows of the items, by length."""
    words = read_words(*text_bytes(pa.array([text for _, text in rows], pa.string())), LETTERS_AND_DIGITS)
    found: dict[int, dict[bytes, set[str]]] = {}
    for (item, _), first, last in zip(rows, words.bounds[:-1], words.bounds[1:]):
        length = min(window_words, last - first)
        for start in range(first, last - length + 1) if length else ():
            found.setdefault(length, {}).setdefault(words.hashes[start : start + length].tobytes(), set()).update([item] if item is not None else [])
    return [Windows(np.frombuffer(b"".join(w), np.uint64).reshape(-1, length), [sorted(items) for items in w.values()]) for length, w in found.items()]


def _counter(shingles: Broadcast):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(len(s.hashes), np.int64) for s in shingles.value]
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for first, last in blocks(offsets):
                words = read_words(data, offsets[first : last + 1], LETTERS_AND_DIGITS)
                for total, s in zip(totals, shingles.value):
                    total += np.bincount(s.find(words)[1], minlength=len(total))
        for total, s in zip(totals, shingles.value):
            seen = total > 0
            yield pa.RecordBatch.from_arrays([pa.array(s.hashes[seen].view(np.int64)), pa.array(total[seen])], names=["shingle", "n"])

    return count


def _finder(prefixes: Broadcast):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, last in blocks(offsets):
                words = read_words(data, offsets[first : last + 1], LETTERS_AND_DIGITS)
                rows = [{"spans": [], "item_ids": set()} for _ in range(last - first)]
                for p in prefixes.value:
                    starts, windows = p.matches(words)
                    order = np.argsort(starts, kind="stable")
                    texts = np.searchsorted(words.bounds, starts[order], "right") - 1
                    length = p.windows.words.shape[1]
                    for text, start, window in zip(texts.tolist(), starts[order].tolist(), windows[order].tolist()):
                        spans, start = rows[text]["spans"], start - int(words.bounds[text])
                        if spans and spans[-1]["first"] <= start <= spans[-1]["end"]:
                            spans[-1]["end"] = max(spans[-1]["end"], start + length)
                        else:
                            spans.append({"first": start, "end": start + length})
                        rows[text]["item_ids"].update(p.windows.items[window])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.diff(words.bounds).astype(np.int64)),
                     pa.array([r["spans"] for r in rows], pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                     pa.array([sorted(r["item_ids"]) for r in rows], pa.list_(pa.string()))], names=["doc_id", "n_words", "spans", "item_ids"])

    return find


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, block_chars: int = 5_000_000) -> DataFrame:
    """Where documents repeat windows of ``window_words`` consecutive words of
    benchmark items (all words of a shorter item).

    Words are runs of ASCII letters, digits and non-ASCII characters, in lower
    case. ``docs`` needs doc_id (unique) and text, ``benchmark`` item_id and
    text; other columns are ignored. Returns one row per document: doc_id,
    n_words, n_hit (words inside any occurrence), spans (ranges of such words)
    and item_ids (items with an occurring window, as strings in their order).
    NULL and empty texts have no words. An item without an id marks words but is
    not listed. With no item at all, nothing is hit.

    Blocks of about ``block_chars`` characters of the benchmark, or one longer
    item, are sent to the executors; each takes two more passes over ``docs``."""
    context = docs.sparkSession.sparkContext
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    count = chars // block_chars + 1
    found = None
    for block in range(count):
        rows = [(r.item_id, r.text) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == block).collect()]
        windows = item_windows(rows, window_words)
        by_length: dict[int, list[np.ndarray]] = {}
        for w in windows:
            by_length.setdefault(w.shingle_words, []).append(w.shingles().ravel())
        shingles = context.broadcast([Shingles(size, np.unique(np.concatenate(h))) for size, h in by_length.items()])
        totals = (docs.select("text").mapInArrow(_counter(shingles), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")))
        counts = {r.shingle: r.n for r in totals.collect()} if windows else {}
        prefixes = context.broadcast([Prefixes(w, counts) for w in windows])
        part = docs.select("doc_id", "text").mapInArrow(
            _finder(prefixes), "doc_id long, n_words long, spans array<struct<first:long,end:long>>, item_ids array<string>")
        found = part if found is None else found.union(part)
    if count > 1:
        found = found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
                                            F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
    hit = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["end"] - 1))))
    return found.select("doc_id", "n_words", F.size(hit).cast("long").alias("n_hit"), "spans", "item_ids")
