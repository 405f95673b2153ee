"""The operators applied to whole tables, one function for each query.

Every function takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import (decontamination, exact_duplicates, language, licenses, near_duplicates, packing, surrogates, token_store,
                           top_k_search, url_filter, whitening)
from martforge.session import new_work_dir

#: (host, start of the path, verdict)
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat ten consecutive words of a benchmark item."""
    found = decontamination.benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced. The key comes from the variable
    SURROGATE_KEY; without it each run draws its own."""
    key = os.environ.get("SURROGATE_KEY", "").encode() or os.urandom(32)
    return surrogates.replace_personal_data(_table(spark, folder, "documents"), key)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families that documents state."""
    return licenses.document_licenses(_table(spark, folder, "documents"), licenses.train_license_model(spark))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned without the held-out quarter."""
    docs = _table(spark, folder, "documents")
    model = language.train_language_model(docs.where(~language.held_out()))
    return language.identify_languages(docs, model).withColumn("held_out", language.held_out())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page, by rules and by what its URL leads to."""
    pages = _table(spark, folder, "pages")
    return url_filter.judge_urls(pages, url_filter.page_links(pages), URL_RULES)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids and read back where they stand."""
    path = new_work_dir(spark, "tokens")
    token_store.write_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), path)
    return token_store.token_positions(spark, path)


def identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return exact_duplicates.exact_duplicates(_table(spark, folder, "documents"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of 2048."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return packing.pack(pieces.drop("ids"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding."""
    return whitening.whiten(whitening.grid_vectors(_table(spark, folder, "embeddings")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = top_k_search.grid_components(_table(spark, folder, "embeddings"))
    return top_k_search.top_k(vectors, vectors.where("vec_id % 50 = 0"))
