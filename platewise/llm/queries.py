"""The operators applied to the tables of a folder, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from platewise.llm.alignment import align_tokens
from platewise.llm.language import identify_languages
from platewise.llm.licences import licence_statements
from platewise.llm.minhash import near_duplicates
from platewise.llm.packing import pack_documents
from platewise.llm.personal_data import find_personal_data
from platewise.llm.piece_bpe import piece_digests
from platewise.llm.ranked_search import search_documents
from platewise.llm.sharding import assign_shards
from platewise.llm.top_products import largest_products
from platewise.llm.vector_groups import near_vectors
from platewise.llm.word_bpe import encoding_digests


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 % of the union shared."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), words=3, percent=85)


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return near_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    return largest_products(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "vec_id % 100 = 0")


def document_encodings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return encoding_digests(spark.read.parquet(f"{source_dir}/documents.parquet"), _tokenizer("word_bpe_49k.json"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document, or piece of one, in training sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), _tokenizer("byte_bpe_50k.json"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards that keep their rows when one is added."""
    return assign_shards(spark.read.parquet(f"{source_dir}/documents.parquet"))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence statement in the documents, with its place and wording."""
    return licence_statements(spark.read.parquet(f"{source_dir}/documents.parquet"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned without the quarter of documents that is held out."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(documents, learn_from=~held_out, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(spark.read.parquet(f"{source_dir}/documents.parquet"))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    return piece_digests(spark.read.parquet(f"{source_dir}/documents.parquet"), _tokenizer("piece_bpe_32k.model"))


def document_alignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document."""
    return align_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
