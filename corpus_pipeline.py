"""The training-corpus pipeline: from raw documents to packed token sequences.

Each stage works on all that the one before it kept. Stages are written as
Parquet and read again, so each starts from stored files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatline.llm import exact, packing, pii, simhash, toxicity
from beatline.llm.store import stored
from beatline.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the model learnt from ``labels`` does not call toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.keep_one_per_text(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose three-word SimHashes differ in at most 3 bits."""
    return simhash.keep_one_per_group(docs, shingle=3, radius=3)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    return pii.replace_personal_data(docs, "beatline").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens as pieces of sequences of at most 1024 tokens."""
    return packing.pack(docs)


STAGES = [
    ("reject toxic documents", reject_toxic),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("replace personal data", replace_personal_data),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the last stage's table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
