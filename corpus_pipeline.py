"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of tables) and returns what it keeps,
with the columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import language, mixing, packing, secret_scan, simhash
from starmart.llm.queries import END_ID, HELD_OUT
from starmart.llm.staging import stage
from starmart.llm.tokens import tokenizer_file

# No language holds this share of the letters of a text that is rejected.
LEAST_LANGUAGE_SHARE = 0.4
# Small sources are passed over up to twice for one pass over the largest.
TARGET = mixing.MixtureTarget(repeats=2.0)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text has letters, most of them in one known language; a missing lang is filled in."""
    model = language.learn_languages(docs.where(f"not ({HELD_OUT})"))
    return language.keep_languages(docs, model, LEAST_LANGUAGE_SHARE)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, those of small sources repeated to even out the mixture."""
    return mixing.mix_sources(docs, TARGET).select(docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return packing.pack_pieces(packing.document_pieces(docs, tokenizer_file(), END_ID))


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("source mixture", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is stored before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
