"""Language identification in two steps: the family, then the language.

Texts are counted as three-byte sequences of their lower-case letters. Linear
support vector machines, one for each pair of classes, first vote for a family
of languages and then for one of its members, so that close relatives are told
apart by weights that were trained on nothing else.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.words import blocks, text_bytes

UNDETERMINED = "und"
FEATURE_BITS = 13
#: ISO 639-1 codes by family; any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "turkic": ["az", "kk", "ky", "tr", "tt", "uz"],
    "uralic": ["et", "fi", "hu"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
_FAMILY = {language: family for family, languages in FAMILIES.items() for language in languages}

_LETTERS = np.full(256, 0x20, np.uint32)
_LETTERS[0x61:0x7B] = _LETTERS[0x41:0x5B] = range(0x61, 0x7B)
_LETTERS[0x80:] = range(0x80, 0x100)


def _features(data: np.ndarray) -> np.ndarray:
    """The feature that starts at each byte but the last two."""
    x = _LETTERS[data]
    return (((x[:-2] << 16) | (x[1:-1] << 8) | x[2:]) * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)


def _share(data: np.ndarray) -> np.ndarray:
    counts = np.bincount(_features(data), minlength=1 << FEATURE_BITS)
    return (counts / max(1, counts.sum())).astype(np.float32)


def train_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, epochs: int = 30) -> tuple[np.ndarray, float]:
    """(weights, bias) of a linear support vector machine with squared hinge
    loss, by dual coordinate descent; y is 1 or -1."""
    x = np.hstack([x, np.full((len(x), 1), 30 * np.sqrt(np.vdot(x, x) / x.size), x.dtype)])
    scale = 1 / np.sqrt(np.vdot(x, x) / len(x))
    x *= scale
    alpha, weights = np.zeros(len(x)), np.zeros(x.shape[1])
    diagonal = np.einsum("ij,ij->i", x, x) + 0.5 / cost
    rng = np.random.default_rng(4)
    for _ in range(epochs):
        for i in rng.permutation(len(x)):
            gradient = y[i] * (x[i] @ weights) - 1 + alpha[i] * 0.5 / cost
            new = max(0.0, alpha[i] - gradient / diagonal[i])
            weights += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return weights[:-1] * scale, float(weights[-1] * x[0, -1])


@dataclass
class Vote:
    """One machine for each pair of classes; the class with most votes wins."""

    classes: list[str]
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def train(cls, x: np.ndarray, labels: np.ndarray) -> Vote:
        classes = sorted(set(labels.tolist()))
        weights, biases = [np.zeros(x.shape[1])], [0.0]
        for a, b in combinations(classes, 2):
            own = (labels == a) | (labels == b)
            w, bias = train_svm(x[own], np.where(labels[own] == a, 1.0, -1.0))
            weights.append(w)
            biases.append(bias)
        return cls(classes, np.array(weights[1:] or weights), np.array(biases[1:] or biases))

    def __call__(self, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(class indexes, confidence from 0 to 1) of texts; text i has the
        features from ``bounds[i]`` on, without the two that reach beyond it."""
        rows = len(bounds) - 1
        if len(self.classes) == 1:
            return np.zeros(rows, int), np.ones(rows)
        votes, sure = np.zeros((rows, len(self.classes))), np.zeros((rows, len(self.classes)))
        ends = np.maximum(bounds[1:] - 2, bounds[:-1])
        for (a, b), weights, bias in zip(combinations(range(len(self.classes)), 2), self.weights, self.biases):
            sums = np.concatenate([[0.0], np.cumsum(weights[features])])
            margin = (sums[ends] - sums[bounds[:-1]]) / np.maximum(1, ends - bounds[:-1]) + bias
            chance = 1 / (1 + np.exp(-np.clip(3 * margin, -50, 50)))
            votes[:, a] += (margin >= 0) + chance / 1e3
            votes[:, b] += (margin < 0) + (1 - chance) / 1e3
            sure[:, a] += chance
            sure[:, b] += 1 - chance
        best = votes.argmax(axis=1)
        return best, sure[np.arange(rows), best] / (len(self.classes) - 1)


@dataclass
class LanguageModel:
    """The vote for a family, and the vote within each family."""

    families: Vote | None
    languages: dict[str, Vote]

    @classmethod
    def train(cls, texts: list[str], languages: list[str]) -> LanguageModel:
        """Learn from texts, and from a short extract of each so that short
        texts are known too."""
        rng, x, y = np.random.default_rng(4), [], []
        for text, language in zip(texts, languages):
            data = np.frombuffer(f" {text} ".encode(), np.uint8)
            start = int(rng.integers(0, max(1, len(data) - 60)))
            x += [_share(data), _share(data[start : start + 60])]
            y += [language] * 2
        x, y = np.array(x), np.array(y)
        families = np.array([_FAMILY.get(language, language) for language in y])
        return cls(Vote.train(x, families), {f: Vote.train(x[families == f], y[families == f]) for f in set(families.tolist())})

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(languages, scores) of texts with a space on either side."""
        if self.families is None:
            return np.full(len(offsets) - 1, UNDETERMINED, object), np.zeros(len(offsets) - 1)
        data, bounds = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        features = _features(data)
        family, score = self.families(features, bounds)
        found = np.full(len(family), UNDETERMINED, object)
        for i, name in enumerate(self.families.classes):
            member, sure = self.languages[name](features, bounds)
            own = family == i
            found[own] = np.array(self.languages[name].classes, object)[member[own]]
            score[own] *= sure[own]
        return found, score


_LABELLED = pa.schema([("text", pa.string()), ("lang", pa.string())])


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _predictor(model: Broadcast):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            padded = batch.column(1)
            data, offsets = text_bytes(padded)
            for first, last in blocks(offsets):
                languages, scores = model.value.predict(data, offsets[first : last + 1])
                letters = np.fromiter(map(_has_letter, padded.slice(first, last - first).to_pylist()), bool)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.where(letters, languages, UNDETERMINED), pa.string()),
                     pa.array(np.where(letters, scores, 0.0))], names=["doc_id", "lang_pred", "score"])

    return predict


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train in a task, whose memory is free again afterwards."""
    rows = pa.Table.from_batches(batches, _LABELLED)
    if len(rows):
        model = LanguageModel.train(*(column.to_pylist() for column in rows.columns))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])


def train_language_model(labelled: DataFrame, rows_each: int = 300, most_chars: int = 20_000) -> LanguageModel:
    """Learn from at most ``rows_each`` texts of each language, of at most
    ``most_chars`` characters: those that come first in the order of a hash of
    doc_id. ``labelled`` needs doc_id, text and lang; rows without a text or a
    language are left out. Where none is left, the model calls every text ``und``."""
    usable = labelled.where((F.length("text") <= most_chars) & F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("nth", F.row_number().over(drawn)).where(F.col("nth") <= rows_each)
    rows = labelled.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")
    trained = rows.repartition(1).sortWithinPartitions("doc_id", "lang", "text").select("text", "lang").mapInArrow(_train, "model binary").first()
    return pickle.loads(trained.model) if trained else LanguageModel(None, {})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each whole text's language: doc_id, lang_pred and score (0 to 1).
    A NULL text or one without letters is ``und`` with score 0. Only text is
    looked at; other columns of ``docs`` are ignored."""
    padded = F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit(" "))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", padded.alias("text")).mapInArrow(_predictor(shared), "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for tests: a quarter of all, by a checksum of its id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2
