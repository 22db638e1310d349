"""Near-duplicate documents by SimHash fingerprints that differ in at most 3 of 64 bits.

Two fingerprints meet in the middle: within distance 3, some 64-bit value lies
within 1 bit of one of them and within 2 bits of the other.  Every fingerprint
emits the values within half the radius, the values are shuffled, and
fingerprints that meet at a value are linked to the least one that is 1 bit
from it.  Any two that meet so are within the radius, so a value links its
group by one row for each member, never by pairs.

Before that, a cheaper key sets aside fingerprints without any neighbour: of
``BLOCKS`` blocks of bits, two fingerprints within distance 3 share all but 3.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.components import connected_components
from cuadra.llm.work import read_documents, written

SEED, DISTANCE = 42, 3
#: More blocks mean longer keys and fewer chance meetings, for more rows: 35 keys of 36 bits with 7 blocks
#: suit some 10**9 distinct fingerprints, 120 keys of 44 bits with 10 blocks 10**11.
BLOCKS = 7


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of the word shingles of a text, as a signed 64-bit integer; 0 if it has no words.

    Words lie between ASCII white space; A-Z count as lower case.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]).tolist()
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    h = np.fromiter((digest(joined[a:b - 1], SEED) for a, b in zip([0, *ends[:n - 1]], ends[-n:])), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, n, 1 << 16):
        ones += np.unpackbits(h[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fp``, the fingerprint as a long, of each row."""
    def hashed(batches):
        for b in batches:
            found = pa.array([fingerprint(t, shingle) for t in b.column(2).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), found], ["doc_id", "text_hash", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        hashed, "doc_id long, text_hash long, fp long")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _longs(values: list[int]) -> Column:
    return F.split(F.lit(",".join(str(_signed(v)) for v in values)), ",").cast("array<long>")


def with_neighbours(found: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """The fingerprints that share all but ``DISTANCE`` of the blocks of bits with another one."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(parts, blocks - DISTANCE)]
    keys = found.select("fp", F.explode(_longs(masks)).alias("mask")).select(
        "fp", "mask", F.col("fp").bitwiseAND(F.col("mask")).alias("key")).repartition("mask", "key")
    shared = keys.groupBy("mask", "key").agg(F.min("fp").alias("a"), F.max("fp").alias("b")).filter("a <> b")
    return keys.join(shared.select("mask", "key"), ["mask", "key"], "left_semi").select("fp").distinct()


def links(found: DataFrame) -> DataFrame:
    """Links (node, other) that join all distinct fingerprints ``fp`` within distance 3, a few for each.

    Of two fingerprints 3 bits apart, one has an even number of ones; only
    those emit the values 2 bits away.
    """
    ball = [[sum(1 << i for i in c) for c in combinations(range(64), r)] for r in range(3)]
    even = F.bit_count("fp") % 2 == 0
    near = found.select("fp", F.explode(_longs(ball[0] + ball[1])).alias("flip"), F.lit(True).alias("near"))
    far = found.filter(even).select("fp", F.explode(_longs(ball[2])).alias("flip"), F.lit(False).alias("near"))
    met = near.unionByName(far).select("fp", "near", F.col("fp").bitwiseXOR(F.col("flip")).alias("value")).repartition("value")
    hubs = met.groupBy("value").agg(F.min(F.when(F.col("near"), F.col("fp"))).alias("hub"), F.count(F.lit(1)).alias("n")) \
        .filter("hub is not null and n > 1")
    pairs = met.join(hubs.select("value", "hub"), "value").filter("fp <> hub").select(
        F.col("fp").alias("node"), F.col("hub").alias("other")).distinct()
    return pairs.filter(F.bit_count(F.col("node").bitwiseXOR(F.col("other"))) <= DISTANCE)


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``, ``root`` and ``text_hash`` of each row of ``docs``.

    ``component_id`` is the least ``doc_id`` that links of at most 3 differing
    bits reach, and ``root`` the least fingerprint, which tells groups apart
    even where ids repeat or are null.  Null, empty and blank texts have fingerprint zero and are
    linked like any other.  Repeated rows give repeated results.
    """
    rows = written(fingerprints(docs, shingle), "fingerprints")
    found = written(with_neighbours(rows.select("fp").distinct()), "neighbours")
    roots = connected_components(links(found))
    first = rows.groupBy("fp").agg(F.min("doc_id").alias("first"))
    rooted = first.join(roots, first["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(least, "root").select("fp", "component_id", "root")
    return rows.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "root", "text_hash")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that of the least id.

    Where texts of one group share that id, one text stays; a missing id comes
    last.  Rows that repeat both id and text stay together.
    """
    least = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias("_least")
    kept = near_duplicates(docs).groupBy("root").agg(least).select("_least")
    same = F.col("doc_id").eqNullSafe(F.col("_least.doc_id")) & (F.xxhash64("text") == F.col("_least.text_hash"))
    return docs.join(kept, same, "left_semi")


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_documents(spark, base_dir))
