"""Exact deduplication with keyed streaming state.

Arriving documents pass a Structured Streaming aggregation keyed by the digest
of their text. Its disk-backed state never expires and holds, per digest, the
document that stays, where its content lies, and how many copies came. Where a
digest is met again, the full texts are compared before rows count as copies.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm.store import stored, text_or_empty
from beatline.operators.joins import sized_broadcast
from beatline.session import new_run_dir

#: State on disk, without space set aside for each partition's logs.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def located(docs: DataFrame) -> DataFrame:
    """``docs`` as (doc_id, text, place), place being the file and the row that hold the content.

    A table that does not come straight from files is first written to the
    shared folder, because its rows could not be found again.
    """
    def rows(df: DataFrame) -> DataFrame:
        meta = df.metadataColumn("_metadata")
        return df.select("doc_id", text_or_empty(),
                         F.struct(meta["file_path"].alias("file"), meta["row_index"].alias("row")).alias("place"))
    try:
        return rows(docs)
    except AnalysisException:
        return rows(stored(docs.select("doc_id", "text"), "content"))


def stream_digests(arrivals: DataFrame, state_dir: str) -> DataFrame:
    """Per digest, the copies seen so far and the largest (doc_id, place), from a stream of arrivals.

    ``arrivals`` is a streaming table of (digest, doc_id, place). The state and
    the progress lie in ``state_dir``; a further run over the same folder goes
    on from there. A micro-batch that runs again writes the same rows to the
    same folder.
    """
    spark = arrivals.sparkSession
    seen = arrivals.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"),
                                          F.max(F.struct("doc_id", "place")).alias("keeper"))
    schema = seen.schema

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/changes/batch={batch_id}")

    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        query = (seen.writeStream.outputMode("update").option("checkpointLocation", f"{state_dir}/state")
                 .trigger(availableNow=True).foreachBatch(write).start())
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    try:
        changes = spark.read.schema(schema).parquet(f"{state_dir}/changes/batch=*")
    except AnalysisException:  # nothing has arrived yet
        return spark.createDataFrame([], schema)
    return changes.groupBy("digest").agg(F.max("copies").alias("copies"), F.max("keeper").alias("keeper"))


def find_copies(docs: DataFrame, digest: Column | None = None, state_dir: str | None = None) -> DataFrame:
    """(doc_id, place, digest, keep_id, group_size, kept) per row of ``docs`` (doc_id, text).

    Texts are copies when their UTF-8 bytes are equal; null counts as empty.
    Of a group the row with the largest doc_id stays; rows without doc_id come
    last, and of rows that repeat a doc_id only one is kept. ``digest`` replaces
    the SHA-256 key; texts that share a key but differ are told apart. Other
    columns are not read, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = located(docs)
    key = F.sha2(F.col("text").cast("binary"), 256) if digest is None else digest
    state_dir = state_dir or new_run_dir(spark, "exact-copies")
    path = f"{state_dir}/arrivals"
    texts.select(key.alias("digest"), "doc_id", "place").write.mode("append").parquet(path)
    arrivals = spark.read.parquet(path)
    groups = stored(stream_digests(spark.readStream.schema(arrivals.schema).parquet(path), state_dir), "copy-groups")

    met_again = sized_broadcast(groups.where("copies > 1").select("digest"), 500_000)
    compared = stored(texts.select(key.alias("digest"), "text").join(met_again, "digest", "left_semi")
                      .groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("most"))
                      .where("least <> most").select("digest"), "differing-texts")
    sure = groups.select(F.col("digest").alias("_digest"), "copies", "keeper")
    if compared.isEmpty():
        return _decide(arrivals.join(sure, F.col("digest") == F.col("_digest")))

    apart = texts.select(key.alias("digest"), "doc_id", "place", "text").join(compared, "digest", "left_semi")
    by_text = apart.groupBy(F.col("text").alias("_text")).agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.struct("doc_id", "place")).alias("keeper"))
    return _decide(arrivals.join(compared, "digest", "left_anti")
                   .join(sure, F.col("digest") == F.col("_digest"))).unionByName(
        _decide(apart.join(by_text, F.col("text") == F.col("_text"))))


def _decide(rows: DataFrame) -> DataFrame:
    own = F.struct("doc_id", "place")
    return rows.select("doc_id", "place", "digest", F.col("keeper.doc_id").alias("keep_id"),
                       F.col("copies").alias("group_size"), own.eqNullSafe(F.col("keeper")).alias("kept"))


def keep_one_per_text(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were.

    A table that does not come straight from files is first written to the shared folder.
    """
    try:
        meta = docs.metadataColumn("_metadata")
        docs.select(meta["row_index"])
    except AnalysisException:
        docs = stored(docs, "content")
        meta = docs.metadataColumn("_metadata")
    gone = sized_broadcast(find_copies(docs).where("not kept").select("place.*"), 500_000)
    return docs.join(gone, (meta["file_path"] == gone["file"]) & (meta["row_index"] == gone["row"]),
                     "left_anti").select(*docs.columns)
