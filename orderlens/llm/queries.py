"""The operators applied to whole tables of a data root.

Each function takes the session and a folder that holds the tables
``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet. Tokenizer
files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    byte_bpe,
    language,
    near_vectors,
    neighbours,
    packing,
    pages,
    quality,
    secrets,
    sentence_pieces,
    shingle_join,
    source_divergence,
    token_alignment,
)
from orderlens.llm.labelled import held_out


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    return neighbours.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.98 or more, as links and components."""
    return near_vectors.near_duplicates(table(spark, root, "embeddings"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose five-word shingles have a Jaccard similarity of 0.8 or more, as components."""
    return shingle_join.similar_documents(table(spark, root, "documents"))


def secrets_found(spark: SparkSession, root: str) -> DataFrame:
    """Credentials and random-looking strings in all documents."""
    documents = table(spark, root, "documents")
    return secrets.scan(documents, secrets.limits(documents))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is of good quality."""
    documents = table(spark, root, "documents")
    scores = quality.score_documents(documents, quality.train(documents, table(spark, root, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= quality.ACCEPT).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract(table(spark, root, "pages"))


def byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded with byte-level BPE and decoded again."""
    return byte_bpe.encode_documents(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document."""
    documents = table(spark, root, "documents")
    found = language.identify(documents, language.train(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common these links are."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return token_alignment.align_documents(table(spark, root, "documents"), *files)


def piece_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded with a SentencePiece model and decoded again."""
    return sentence_pieces.encode_documents(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far apart the vocabularies of each language's sources are, and the terms that set each source apart."""
    return source_divergence.audit_sources(table(spark, root, "documents"))
