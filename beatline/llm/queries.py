"""Jobs over a folder of tables: one function per operator, taking (spark, folder)."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm import (chat, exact, packing, phrases, pieces, pii, quality, ranking, simhash, toxicity, urls,
                          vectors)
from beatline.sources.tables import read_table


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash over three-word shingles and its near-duplicate group at up to 3 bits."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle=3, radius=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the copy of its text that stays and the number of copies."""
    copies = exact.find_copies(read_table(spark, folder, "documents"))
    return copies.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: each piece's place and a checksum of its ids."""
    packed = packing.pack(read_table(spark, folder, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training, read back from the formatted text and digested.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn and
    ``loss_sha256`` the texts under the loss mask.
    """
    @F.pandas_udf("turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read_back(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, learned in zip(formatted, spans):
            turns = "".join(f"{role}\n{said}\n" for role, said in chat.read_turns(text))
            loss = "".join(chat.read_learned(text, learned))
            rows.append((hashlib.sha256(turns.encode()).hexdigest(), len(loss),
                         hashlib.sha256(loss.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    done = chat.format_conversations(turns).select("conv_id", "n_turns",
                                                   read_back("formatted", "loss_spans").alias("_read"))
    return done.select("conv_id", "n_turns", "_read.*")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, learnt from labels outside a held-out fifth."""
    judged = toxicity.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "spans")


def pseudonymised_documents(spark: SparkSession, folder: str, key: str = "beatline") -> DataFrame:
    """All documents with surrogates in place of personal data, and the number of replacements."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pii.replace_personal_data(docs, key)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host, path, rule and whether its URL is allowed or blocked."""
    return urls.judge_urls(read_table(spark, folder, "pages"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's links at a cosine of 0.95 or more, and its group."""
    return vectors.link_vectors(read_table(spark, folder, "embeddings"), least=0.95)


def best_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's three best segmentations: number of pieces of the best, checksums and scores of all."""
    def checksum(ids) -> Column:
        return F.crc32(F.to_json(ids).cast("binary"))

    coded = pieces.encode(read_table(spark, folder, "documents"), n=3)
    others = F.array_compact(F.array(*[checksum(F.get("others", i)) for i in range(2)]))
    return coded.select("doc_id", F.size("ids").alias("n_pieces"), checksum("ids").alias("ids_crc32"), "scores",
                        others.alias("others_crc32"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases of up to five words that exceed chance most."""
    return phrases.mine(read_table(spark, folder, "documents"), threshold=100, longest=5, top=2_000)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of good quality, learnt from labels outside a held-out fifth."""
    judged = quality.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                                     metadata=["n_chars"])
    return judged.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranking.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), top=10)
