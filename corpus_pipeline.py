"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns documents again;
the last one returns their places in sequences.  ``run`` writes every stage's result to
the shared work folder before the next stage reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import language_id, mixing, near_duplicates, packing, secret_scan
from shelfwise.session import work_dir
from shelfwise.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language stays ambiguous; ``lang`` becomes the language found
    where it was missing."""
    name = f"language_{uuid.uuid4().hex}"
    found = docs.withColumn(name, language_id.identify(language_id.fit(docs))("text"))
    clear = found.filter((F.col(name)["lang"] != language_id.UNDETERMINED) & ~F.col(name)["ambiguous"])
    return clear.withColumn("lang", F.coalesce("lang", F.col(name)["lang"])).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the smallest id, of every group that shares 80 percent of its shingles; documents without an id stay."""
    groups = near_duplicates.near_duplicate_groups(docs, percent=80)
    return docs.join(groups.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in a text by a mark and count the characters anew; all documents stay."""
    cleaned = docs.withColumn("text", secret_scan.without_secrets("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the mix of nine parts good to one part poor text has no use for, toxic ones first.

    Every document is used once at most, so that ids stay unique; the scarcer of the two sets the size of the mix.
    """
    labelled = mixing.labelled_domains(read_table(spark, sf_dir, "labels"))
    rates = mixing.mix_documents(docs, labelled, mixing.TARGET_WEIGHTS, None)
    return docs.join(rates.filter("copies = 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2,048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mix", mix_domains),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{work_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
