"""Named jobs over a folder of Parquet tables: documents, embeddings, labels and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import (
    language_id, mixing, near_duplicates, packing, page_text, perplexity, pseudo_likelihood, repeated_passages, secret_scan,
    similar_vectors, token_files,
)
from shelfwise.sources.tables import read_table


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics, perplexity and verdict of every document."""
    return perplexity.quality_of_documents(read_table(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the passages of 400 bytes that stand in more than one place."""
    return repeated_passages.repeated_passages_of_documents(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2,048."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return similar_vectors.near_duplicates_of_embeddings(read_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.documents_by_language(read_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document."""
    return pseudo_likelihood.score_documents(read_table(spark, folder, "documents"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use every document for a mix of nine parts good to one part poor text, without toxic ones."""
    labelled = mixing.labelled_domains(read_table(spark, folder, "labels"))
    return mixing.mix_documents(read_table(spark, folder, "documents"), labelled, mixing.TARGET_WEIGHTS, "good")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in every document, with their places."""
    return secret_scan.secrets_of_documents(read_table(spark, folder, "documents"))


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Compressed token files of all documents, written and read back."""
    return token_files.token_files_of_documents(read_table(spark, folder, "documents"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word shingles."""
    return near_duplicates.near_duplicates_of_documents(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(read_table(spark, folder, "pages"))
