"""Exact deduplication with keyed state on disk that never expires.

Documents arrive as a stream of narrow rows: a digest of the text without
white space, the document's id and length, and the file that holds its text.
A streaming aggregation keeps, for each digest, the row that stays and the
number of documents seen.  The state lies in RocksDB on the executors' disks,
with checkpoints in the shared folder, and later documents are compared with
all earlier ones.  Digests that are hit more than once have the full bytes of
their texts compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.work import read_documents, work_folder

WHITE_SPACE = " \t\n\v\f\r"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Number of marks for digests hit more than once: the most rows of the broadcast that finds their texts.
MARKS = 1 << 20


def compact(text: str | Column = "text") -> Column:
    """A text without its white space; a null text is empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def arrivals(docs: DataFrame, digest=sha256) -> DataFrame:
    """What the state needs to know of each document; the SHA-256 too where another digest is the key."""
    sha = [] if digest is sha256 else [sha256(compact()).alias("text_sha256")]
    return docs.select("doc_id", digest(compact()).alias("digest"), F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
                       F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("row"), *sha)


def absorb(spark: SparkSession, folder: str) -> DataFrame:
    """Take the new files of ``folder``/arrivals into the state of ``folder``/state, and read the state.

    Per ``digest``: ``stays`` (of the longest original text, then of the
    smallest id, ``doc_id``, ``file`` and ``row``) and ``seen``, the number of
    documents.  A restart goes on after the last finished batch, without
    losing or repeating a document.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")  # no space ahead of need, in each partition
    source = session.read.parquet(f"{folder}/arrivals")
    # ~id falls as the id rises, for every 64-bit id
    stays = F.struct("n_chars", F.bitwise_not("doc_id").alias("id"), F.bitwise_not("row").alias("row"), "file")
    state = session.readStream.schema(source.schema).parquet(f"{folder}/arrivals").groupBy("digest").agg(
        F.max(stays).alias("stays"), F.count(F.lit(1)).alias("seen"))
    state.writeStream.format("noop").outputMode("update").trigger(availableNow=True).option(
        "checkpointLocation", f"{folder}/state").start().awaitTermination()
    found = spark.read.format("statestore").load(f"{folder}/state")
    top, seen = [f"value.`{f.name}`" for f in found.schema["value"].dataType]
    return found.select("key.digest", F.col(f"{top}.n_chars").alias("n_chars"), F.bitwise_not(f"{top}.id").alias("keep_id"),
                        F.bitwise_not(f"{top}.row").alias("keep_row"), F.col(f"{top}.file").alias("keep_file"),
                        F.col(seen).alias("group_size"))


def unequal_digests(docs: DataFrame, state: DataFrame, digest=sha256, marks: int = MARKS) -> DataFrame:
    """Digests that texts with different bytes share.

    Of all texts, only those whose digest may have been hit more than once are
    moved; a broadcast of at most ``marks`` numbers tells them.  The least and
    the greatest text of a digest are equal if all are, so each task sends two
    texts for a digest, however many copies it has read.
    """
    mark = F.pmod(F.xxhash64("digest"), F.lit(marks)).alias("mark")
    hit = state.filter("group_size > 1").select(mark).distinct()
    texts = docs.select(digest(compact()).alias("digest"), compact().alias("bytes")).select("*", mark)
    return texts.join(F.broadcast(hit), "mark", "left_semi").groupBy("digest").agg(
        F.min("bytes").alias("a"), F.max("bytes").alias("b")).filter("a <> b").select("digest")


def exact_duplicates(docs: DataFrame, digest=sha256) -> DataFrame:
    """Which of the documents with equal texts, white space aside, stays.

    Returns for each row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256`` and ``keep_file``, where the kept text lies (empty
    if ``docs`` doesn't come from files).  Null texts equal empty ones.  Of
    rows repeated with their id, one stays.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "exact_dedup")
    arrivals(docs, digest).write.parquet(f"{folder}/arrivals")
    rows = spark.read.parquet(f"{folder}/arrivals")
    absorb(spark, folder).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    if not unequal_digests(docs, groups, digest).isEmpty():
        return exact_duplicates(docs, lambda text: text)  # the digest can't tell some texts apart; their full bytes can
    return rows.join(groups.drop("n_chars"), "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.col("digest" if digest is sha256 else "text_sha256").alias("text_sha256"), "keep_file")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    kept = exact_duplicates(docs).filter("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_kept"))
    hashed = docs.withColumn("_sha", sha256(compact()))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_sha") == F.col("_kept"))
    return hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_sha"]).select(*docs.columns)


def run_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return exact_duplicates(read_documents(spark, base_dir))
