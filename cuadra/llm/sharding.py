"""Shards of nearly equal size that keep equal texts together.

Texts are hashed into a fixed number of groups, the smallest units that are
never split, in the order of their numbers.  The smallest capacity with which
the groups still fit into the shards is found by binary search, with a greedy
check for each capacity; the shards are cut under that capacity.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.work import number_rows, read_documents, written

#: Groups of texts: their sizes are all that the driver gets, whatever the number of documents.
GROUPS = 1 << 16


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least size that the largest of ``shards`` contiguous shards can have."""
    ends = np.cumsum(sizes)
    low, high = max(int(sizes.max(initial=0)), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        capacity, at, used = (low + high) // 2, 0, 0
        while at < len(sizes) and used <= shards:
            at = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + capacity, side="right"))
            used += 1
        low, high = (low, capacity) if used <= shards else (capacity + 1, high)
    return low


def cut_points(sizes: np.ndarray, shards: int) -> list[int]:
    """The first group of each shard after shard 0.

    No shard exceeds the smallest capacity.  Within it, each takes an equal
    share of what is left, as far as the rest still fits into the shards that
    follow: one very large group doesn't leave other shards empty.
    """
    capacity, ends = smallest_capacity(sizes, shards), np.cumsum(sizes)
    reach = np.searchsorted(ends, np.concatenate([[0], ends[:-1]]) + capacity, side="right")
    needed = np.zeros(len(sizes) + 1, dtype=np.int64)  # shards for the groups from here on
    for k in range(len(sizes) - 1, -1, -1):
        needed[k] = 1 + needed[reach[k]]
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        done = int(ends[at - 1]) if at else 0
        share = done + (int(ends[-1]) - done) / left
        to = int(np.searchsorted(ends, share, side="left"))
        to += to < len(sizes) and ends[to] - share <= share - (ends[to - 1] if to else 0)
        to = min(max(to, at), int(reach[at]) if at < len(sizes) else at)
        while needed[to] > left - 1:
            to += 1
        cuts.append(to)
        at = to
    return cuts


def shard_rows(rows: DataFrame, shards: int, group: str = "group", size: str = "size", key: str = "doc_id",
               groups: int = GROUPS) -> DataFrame:
    """``rows`` with their ``shard`` (0 to ``shards`` - 1) and gapless ``slot`` in it.

    ``group`` numbers the units that stay whole, from 0 to ``groups`` - 1.
    Shards differ by more than the size of a group only where one group alone
    is larger than an equal share.  An empty table gives an empty result.
    """
    found = rows.groupBy(group).agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("n")).collect()
    sizes, counts = np.zeros(groups, dtype=np.int64), np.zeros(groups, dtype=np.int64)
    for r in found:
        sizes[r[group]], counts[r[group]] = r["bytes"], r["n"]
    cuts = cut_points(sizes, shards)
    before = np.concatenate([[0], np.cumsum(counts)])
    shard = sum((F.col(group) >= c).cast("int") for c in cuts) if cuts else F.lit(0)
    first = F.array(*[F.lit(int(before[c])) for c in [0, *cuts]])
    placed = number_rows(rows, [group, key], "_row").withColumn("shard", shard)
    return placed.withColumn("slot", F.col("_row") - first[F.col("shard")].cast("long")).drop("_row")


def document_sizes(docs: DataFrame, groups: int = GROUPS, overhead: int = 16) -> DataFrame:
    """Id, stored size (UTF-8 bytes plus ``overhead``), checksum and group of each text; null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.pmod(F.xxhash64(text), F.lit(groups)).cast("int").alias("group"))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Shard and slot of each document: shards nearly equal in bytes, equal texts in one shard."""
    rows = written(document_sizes(docs), "document_sizes")
    return shard_rows(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def run_shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal size."""
    return shard_documents(read_documents(spark, base_dir))
