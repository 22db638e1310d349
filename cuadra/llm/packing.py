"""Best-fit packing of documents into training sequences of a fixed number of tokens.

Documents are sorted by length over range partitions and taken from the
longest to the shortest.  At each length, all its documents go at once to the
successor gaps, the smallest that hold them; the rank among documents of equal
length decides who gets which gap; the gaps shrink, and the next length
follows.  Documents of one length are interchangeable, so the sweeps work on
the number of pieces of each length (at most ``capacity`` rows, however many
documents there are) and on runs of sequences with equal gaps.  Spark then
places every document by its rank.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.tokens import encoded
from cuadra.llm.work import number_rows, read_documents, written

PIECE = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, file: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text", width: int = 4, special: Mapping[str, int] | None = None) -> DataFrame:
    """The token ids of each document, with ``end_id`` after it, in pieces of at most ``capacity`` ids.

    Only longer documents are cut, and only their first piece may be shorter.
    ``ids`` holds little-endian unsigned integers of ``width`` bytes.  A null text
    counts as empty and gives a piece with the end id alone.  Rows that share a
    ``doc_id`` are documents of their own.  ``special`` is that of ``tokens.encoded``.
    """
    narrow = (lambda ids: ids) if width == 4 else (lambda ids: np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes())
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches):
        for keys, texts in encoded(batches, file, end_id, special):
            rows = []
            for key, ids in zip(keys, texts):
                n = len(ids) // 4
                starts = [0, *range((n - 1) % capacity + 1, n, capacity)]
                rows += [(key, k, a, b - a, narrow(ids[4 * a:4 * b]))
                         for k, (a, b) in enumerate(zip(starts, [*starts[1:], n]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(cut, PIECE)


def best_fit(counts: Mapping[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces go: best-fit decreasing over the number of pieces of each length.

    ``first`` is the row, in ascending order of length, from which a line of
    the plan holds; from there each ``each`` rows share the next sequence
    from ``sequence`` on, from place ``offset`` on.
    """
    first, n = {}, 0
    for length in sorted(counts):
        first[length], n = n, n + counts[length]
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of sequences, as first sequence and number
    sizes: list[int] = []

    def put(gap: int, sequence: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                insort(sizes, gap)
            gaps.setdefault(gap, []).append((sequence, number))

    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        row, left = first[length], counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                new = -(-left // (capacity // length))
                put(capacity, opened, new)
                opened += new
                continue
            gap = sizes[at]
            sequence, number = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            each = gap // length
            placed = min(left, number * each)
            full, rest = divmod(placed, each)
            plan.append((row, sequence, each, capacity - gap, length))
            put(gap - each * length, sequence, full)
            put(gap - rest * length, sequence + full, int(rest > 0))
            put(gap, sequence + full + (rest > 0), number - full - (rest > 0))
            row, left = row + placed, left - placed
    return pd.DataFrame(plan, columns=["first", "sequence", "each", "offset", "length"], dtype="int64").sort_values("first")


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the sequence (``sequence_id``) and the place in it (``offset``) of each row.

    ``length`` must lie between 1 and ``capacity``.  The other columns stay,
    whatever they hold; ``doc_id`` and ``piece`` only settle the order of
    pieces of equal length.  Sequences are filled without gaps from place 0.
    """
    rows = number_rows(pieces, ["length", "doc_id", "piece"], "_row")
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    plan = best_fit(counts, capacity)
    first, sequence, each, offset, length = (plan[c].to_numpy() for c in plan.columns)

    @F.pandas_udf("sequence_id long, offset long")
    def place(row: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(first, row.to_numpy(), side="right") - 1
        turn, nth = np.divmod(row.to_numpy() - first[at], each[at])
        return pd.DataFrame({"sequence_id": sequence[at] + turn, "offset": offset[at] + nth * length[at]})

    return rows.withColumn("_at", place("_row")).select(*pieces.columns, "_at.sequence_id", "_at.offset")


def packed_sequences(packed: DataFrame, width: int = 4) -> DataFrame:
    """One row per sequence: its token ids (``ids``, of 4 bytes each), and in ``pieces`` what lies where, in order of ``offset``.

    ``width`` is the bytes of an id in ``packed``, which may be 2.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "piece", "start", "ids"))).alias("parts")
    names = ("offset", "length", "doc_id", "piece", "start")
    digits = F.array_join(F.transform("parts", lambda x: F.hex(x["ids"])), "")
    if width == 2:
        digits = F.regexp_replace(digits, "(.{4})", "$10000")
    # dealt out by sequence before they are gathered, as hardly two pieces of a sequence meet earlier
    return packed.repartition("sequence_id").groupBy("sequence_id").agg(parts).select(
        "sequence_id", F.unhex(digits).alias("ids"), F.transform("parts", lambda x: F.struct(*[x[c].alias(c) for c in names])).alias("pieces"))


def pack_documents(docs: DataFrame, file: str, capacity: int = 2048, width: int = 2, special: Mapping[str, int] | None = None) -> DataFrame:
    """Training sequences of at most ``capacity`` token ids that hold all of ``docs``, as ``packed_sequences`` gives them.

    The ids wait in the written pieces until all places are known, so that they
    aren't sorted by length.  Until they are in their sequences they take
    ``width`` bytes: 2 for vocabularies up to 65,536 entries, 4 for larger ones.
    """
    found = token_pieces(docs, file, capacity, width=width, special=special)
    pieces = written(found.withColumn("_key", F.monotonically_increasing_id()), "token_pieces", "zstd")
    places = pack(pieces.drop("ids"), capacity)
    return packed_sequences(places.hint("shuffle_hash").join(pieces.select("_key", "ids"), "_key"), width)


def piece_digests(sequences: DataFrame) -> DataFrame:
    """The pieces of packed sequences, each with the checksum of its ids as they stand in the sequence."""
    digest = lambda x: F.crc32(F.substring("ids", 4 * x["offset"].cast("int") + 1, 4 * x["length"].cast("int")))
    names = ("doc_id", "piece", "start", "length")
    return sequences.select("sequence_id", F.inline(F.transform("pieces", lambda x: F.struct(
        *[x[c].alias(c) for c in names], digest(x).alias("ids_crc32"), x["offset"].alias("offset"))))).select(
        *names, "ids_crc32", "sequence_id", "offset")


def run_pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: where each piece lies, with a checksum of its ids."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return piece_digests(pack_documents(read_documents(spark, base_dir), file, special={"<|endoftext|>": 50256}))
