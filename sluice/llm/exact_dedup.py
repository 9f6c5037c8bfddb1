"""Exact de-duplication of documents as a stateful stream.

Every document is reduced to the SHA-256 digest of its normalised text, and a
stream over these fingerprints keeps one state row per digest: the document
that stays, where its content lies, and how many copies were seen.  State is
kept on disk and never expires, so copies meet however far apart they arrive.
Copies are combined before they reach the state, so a text that makes up a
large part of the corpus costs one state update per task and micro-batch.

Digests alone do not decide: the whole texts of all documents whose digest was
seen more than once are compared byte by byte before any of them is dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.texts import documents
from sluice.operators.joins import broadcast_if_small
from sluice.session import DEFAULT_CONF, scratch_path, session_settings, tidy_phases
from sluice.sources.tables import read_table

# State in RocksDB rather than the heap; files grow as needed, since there may be many small stores.
ON_DISK = {key: value for key, value in DEFAULT_CONF.items() if ".stateStore." in key} | {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}
Digest = Callable[[bytes], bytes]


def sha256(data: bytes) -> bytes:
    return hashlib.sha256(data).digest()


def fingerprints(docs: DataFrame, digest: Digest = sha256, with_text: bool = False) -> DataFrame:
    """Each document's digest after lower-casing A-Z, optionally with the normalised bytes themselves.

    Works on batch and streaming input; ``locator`` is passed through.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or b"").lower() for t in pc.cast(batch.column("text"), pa.binary()).to_pylist()]
            columns = {"doc_id": batch.column("doc_id"), "locator": batch.column("locator"),
                       "digest": pa.array([digest(t) for t in texts], pa.binary())}
            if with_text:
                columns["content"] = pa.array(texts, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)
    return docs.mapInArrow(read, "doc_id long, locator string, digest binary" + (", content binary" if with_text else ""))


def track_copies(marks: DataFrame, changes: str, checkpoint: str, trigger: dict | None = None):
    """Start the de-duplicating stream over ``fingerprints`` rows.

    Keyed state holds, per digest, the largest ``doc_id`` with its locator and
    the number of copies; each micro-batch writes its changed states to its own
    folder of ``changes``, which a replayed batch overwrites.
    """
    states = marks.groupBy("digest").agg(
        F.max(F.struct("doc_id", "locator")).alias("keeper"), F.count(F.lit(1)).alias("copies"))

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")
    with session_settings(marks.sparkSession, ON_DISK):
        return (states.writeStream.outputMode("update").foreachBatch(save)
                .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def current_groups(spark: SparkSession, changes: str) -> DataFrame:
    """The latest state of every digest.  Both parts only ever grow, so the largest is the latest."""
    return (spark.read.parquet(changes).groupBy("digest")
            .agg(F.max("keeper").alias("keeper"), F.max("copies").alias("copies"))
            .select("digest", F.col("keeper.doc_id").alias("keep_id"), F.col("keeper.locator").alias("keep_locator"), "copies"))


def exact_groups(docs: DataFrame, digest: Digest = sha256) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest``: one row per document, dropped ones too.

    Of equal texts the row with the largest ``doc_id`` stays.  A null text
    counts as empty, and all empty texts are equal.  Rows that repeat both
    ``doc_id`` and text count as copies and share their fate.  A row without
    ``doc_id`` is kept only if no equal text has one.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "exact-dedup")
    located = documents(docs, locator=F.input_file_name())
    fingerprints(located, digest).write.parquet(f"{folder}/marks")
    marks = spark.read.parquet(f"{folder}/marks")
    stream = spark.readStream.schema(marks.schema).parquet(f"{folder}/marks")
    track_copies(stream, f"{folder}/changes", f"{folder}/state", {"availableNow": True}).awaitTermination()
    groups = current_groups(spark, f"{folder}/changes")

    hits = marks.join(groups.where("copies > 1").select("digest"), "digest", "left_semi").select("doc_id").distinct()
    texts = (fingerprints(located.join(broadcast_if_small(hits), "doc_id", "left_semi"), digest, with_text=True)
             .groupBy("digest", "content").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies")))
    clashing = texts.groupBy("digest").count().where("count > 1").select("digest").checkpoint()
    result = _grouped(marks, groups, ["digest"])
    if not clashing.limit(1).count():
        return result
    # Different texts under one digest: these few are grouped by their bytes.
    apart = fingerprints(located, digest, with_text=True).join(clashing, "digest", "left_semi")
    exact = apart.groupBy("digest", "content").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
    return result.join(clashing, "digest", "left_anti").unionByName(_grouped(apart, exact, ["digest", "content"]))


def _grouped(marks: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    return (marks.join(groups.select(*keys, "keep_id", "copies"), keys)
            .select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each different text, all columns kept.

    Rows that share a ``doc_id`` are told apart by their texts.  Rows without ``doc_id``
    cannot be named, so all of them stay.  An empty table stays empty.
    """
    with tidy_phases(docs.sparkSession):
        groups = exact_groups(docs).where("doc_id is not null")
        ids = (groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.count_if("kept").alias("stay"))
               .where("stay = 0 or rows > 1").checkpoint())
        shared = ids.where("stay > 0").select("doc_id")
        again = shared.limit(1).count() > 0
    rows = docs.join(broadcast_if_small(ids.select("doc_id")), "doc_id", "left_anti").select(*docs.columns)
    if not again:
        return rows
    small = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)
    kept = groups.where("kept").select("doc_id", F.col("digest").alias("_digest")).join(shared, "doc_id", "left_semi")
    once = (docs.join(shared, "doc_id", "left_semi").withColumn("_digest", F.unhex(F.sha2(small, 256)))
            .join(kept, ["doc_id", "_digest"], "left_semi").dropDuplicates(["doc_id", "_digest"]))
    return rows.unionByName(once.select(*docs.columns))


def exact_duplicates_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with equal texts after lower-casing A-Z, and the one of each that stays."""
    return (exact_groups(read_table(spark, base_dir, "documents"))
            .select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")))
