"""Token ids of a corpus in flat binary files, for readers that map them into memory.

Each range of document ids has three files: ``.ids`` holds the token ids as
little-endian unsigned integers, ``.offsets`` the 64-bit place of each
document's first id and the end of the last, ``.docs`` the 64-bit document
ids.  The table ``manifest`` lists the ranges in order with the ids before
each (``base``), the prefix sums of the ranges' totals.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.llm.tokens import encoded
from cuadra.llm.work import read_documents, work_folder

#: Stands for a null document id, which sorts first.
NO_ID = -(1 << 63)
#: Ids handed to Spark at once when files are read.
IDS = 4_000_000


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def write_token_files(docs: DataFrame, folder: str, file: str, end_id: int, width: int = 2,
                      special: Mapping[str, int] | None = None) -> DataFrame:
    """Write the token ids of ``docs``, each followed by ``end_id``, in ascending ``doc_id``; return the manifest.

    ``width`` is the bytes of an id: 2 for vocabularies up to 65,536 entries,
    4 for larger ones.  A null text counts as empty.  Rows that share an id, or
    have none, follow each other in any order.  ``special`` is that of
    ``tokens.encoded``.  A repeated task writes files of its own, and only those
    of the task that ended well are listed.
    """
    def write(batches):
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        lengths, keys = [np.zeros(1, np.int64)], []
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for found, texts in encoded(batches, file, end_id, special):
                for ids in texts:
                    out.write(np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes())
                lengths.append(np.array([len(x) // 4 for x in texts], np.int64))
                keys.append(np.array([NO_ID if k is None else k for k in found], np.int64))
        offsets = np.cumsum(np.concatenate(lengths))
        for kind, values in (("offsets", offsets), ("docs", np.concatenate([np.empty(0, np.int64), *keys]))):
            with store.open_output_stream(f"{path}/{name}.{kind}") as out:
                out.write(values.astype("<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "name": [name], "width": pa.array([width], pa.int32()),
                                          "documents": [len(offsets) - 1], "tokens": [int(offsets[-1])]})

    ranges = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ranges.mapInArrow(write, "part int, name string, width int, documents long, tokens long").write.parquet(f"{folder}/ranges")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spark = docs.sparkSession
    spark.read.parquet(f"{folder}/ranges").withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0))).write.parquet(
        f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of the files in ``folder``: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    def values(store, path, kind) -> np.ndarray:
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(path, kind, "r") if os.path.getsize(path) else np.empty(0, kind)
        with store.open_input_file(path) as f:
            return np.frombuffer(f.read_buffer(), kind)

    def read(batches):
        store, path = _store(folder)
        for batch in batches:
            for r in batch.to_pylist():
                ids = values(store, f"{path}/{r['name']}.ids", f"<u{r['width']}")
                offsets, docs = (values(store, f"{path}/{r['name']}.{k}", "<i8") for k in ("offsets", "docs"))
                a = 0
                while a < len(docs):
                    b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + IDS, side="right")) - 1)
                    cuts = offsets[a:b + 1]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(docs[a:b], pa.int64(), mask=docs[a:b] == NO_ID), pa.array(cuts[:-1] + r["base"]), pa.array(np.diff(cuts)),
                        pa.array([ids[x:y].astype("<u4").tobytes() for x, y in zip(cuts[:-1], cuts[1:])], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])
                    a = b

    ranges = spark.read.parquet(f"{folder}/manifest")
    return ranges.repartitionByRange(max(1, ranges.count()), "part").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")


def run_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, and report on each document as read back from them."""
    folder = work_folder(spark, "token_files")
    write_token_files(read_documents(spark, base_dir), folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1,
                      special={"<|startoftext|>": 49406, "<|endoftext|>": 49407})
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
