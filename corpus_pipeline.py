"""From raw documents to packed training sequences, in four stages.

Documents without a recognisable language go, one document of each group of near-duplicates stays,
personal data is replaced by its kind, and what is left is packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from platewise.llm.language import NOTHING_LEARNED, TOLD, identify_languages
from platewise.llm.minhash import one_of_each_group
from platewise.llm.packing import pack_documents
from platewise.llm.personal_data import redact_personal_data
from platewise.llm.storage import stored


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that can be in a language of the labelled ones.

    Those without any letter go, and those mostly in scripts that no labelled document uses. Where
    no document has a label, all with letters stay.
    """
    found = identify_languages(docs, learn_from=F.lit(True), keep=docs.columns)
    # By position, because the documents may have columns named like those of the result.
    names = [f"column_{i}" for i in range(len(docs.columns))]
    found = found.toDF(*names, "language", "share", "told_by", "spans")
    return found.where(F.col("told_by").isin(TOLD, NOTHING_LEARNED)).select(*names).toDF(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return one_of_each_group(docs, words=5, percent=80)


def redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced; ``n_chars`` follows the new text."""
    clean = redact_personal_data(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every remaining document in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", with_language),
    ("near-duplicates", without_copies),
    ("personal data", redacted),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each reading what the one before has stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
