"""Each operator applied to a whole table of a folder, with its production parameters.

Every function takes (spark, folder of Parquet tables) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import embedding_dedup, exact_dedup, html_text, language, mixing, neighbours, packing, secret_scan, simhash, token_files
from starmart.llm.tokens import tokenizer_file
from starmart.session import fresh_workspace

# The id that closes each document.
END_ID = 2
# Texts of two thirds of the documents teach languages; the others measure how well.
HELD_OUT = "crc32(cast(doc_id as string)) % 3 = 1"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, read them back and list what they hold."""
    path = f"{fresh_workspace(spark, 'token-files')}/ids"
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_file(), END_ID)
    return token_files.document_tokens(token_files.read_token_files(spark, path))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the documents that are not held out."""
    docs = _table(spark, folder, "documents")
    model = language.learn_languages(docs.where(f"not ({HELD_OUT})"))
    return language.identify_languages(docs, model).select("doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    pieces = packing.document_pieces(_table(spark, folder, "documents"), tokenizer_file(), END_ID)
    return packing.pack_pieces(pieces)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every draw of a document when sources are mixed with up to four passes over small ones."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select("doc_id", "source", "epoch", "mix_position")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of each twentieth embedding."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the group of near-duplicates of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    return secret_scan.find_secrets(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(_table(spark, folder, "pages"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The links and the group of near-duplicates of every embedding."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for every document, among those with equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))
