"""From raw documents to packed training sequences, one written stage at a time.

Each stage reads what the last one kept and returns the columns of documents;
the last one returns where each piece of a document stands in the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from martforge.llm import decontamination, exact_duplicates, language, near_duplicates, packing
from martforge.session import materialize


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that can be told, with that language as
    their lang. Documents without a text or without letters go. All stay as they
    are where no document has a text and a language to learn from."""
    model = language.train_language_model(docs)
    if model.families is None:
        return docs
    found = language.identify_languages(docs, model).where(f"lang_pred <> '{language.UNDETERMINED}'")
    return docs.join(found, docs.doc_id == found.doc_id).select(*[found.lang_pred.alias(c) if c == "lang" else docs[c] for c in docs.columns])


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with the same text but for white space. NULL
    and empty texts are one group."""
    return docs.join(exact_duplicates.exact_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates. Documents without words
    all stay."""
    return docs.join(near_duplicates.near_duplicate_groups(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that repeat no passage of a benchmark item. Documents without
    words all stay."""
    found = decontamination.benchmark_overlap(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of 2048. A document without text is one token,
    its end."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer).drop("ids"))


STAGES = [
    ("language", known_languages),
    ("exact duplicates", distinct_texts),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
