"""Nearest neighbours by largest inner product, found by comparing every query with every vector.

Queries and vectors are dealt into blocks.  Each pair of blocks is one matrix
product, of which only the best of each query leave the task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.work import read_documents, written
from cuadra.operators.ranking import top_n_per_group

#: Vectors, and queries, of a block: about so many at most; and the least number of blocks, so that small tables are spread as well.
BLOCK, BLOCKS = 5000, 16


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v`` (doubles) of the vectors that take part.

    Null and zero vectors, those with null or non-finite components, and those
    of another length than most take none.
    """
    v = F.col("embedding").cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(F.col("vec_id").cast("long"), v.alias("v")).filter(
        "v is not null and vec_id is not null").filter(~F.exists("v", bad) & F.exists("v", lambda x: x != 0))
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("v") == (length["n"] if length else 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors nearest to each query, other than itself: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``.  ``score`` is the inner
    product of the original vectors in double precision; ties go to the
    smaller ``vec_id``.  Norms may differ.  Of equal vectors, the ``k`` + 1
    with the smallest ids can be among the nearest, and only they are compared.
    """
    index = written(top_n_per_group(usable(vectors).distinct(), ["v"], [F.col("vec_id")], k + 1, "_n").drop("_n"), "indexed_vectors")
    asked = written(usable(queries).distinct(), "asked_vectors")
    n_index, n_asked = (max(BLOCKS, -(-rows.count() // BLOCK)) for rows in (index, asked))

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row in one block of its own table, once for every block of the other."""
        return rows.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other)).groupBy("i", "j")

    def compare(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(x):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        qs, xs, ids = np.stack(q["v"].to_numpy()), np.stack(x["v"].to_numpy()), x["vec_id"].to_numpy()
        longest = np.sqrt((xs ** 2).sum(axis=1).max())
        out = []
        for a in range(0, len(qs), 500):
            some = qs[a:a + 500]
            rough = some @ xs.T
            cut = np.partition(rough, max(0, len(xs) - k - 1), axis=1)[:, max(0, len(xs) - k - 1)]
            # more than the product's rounding can amount to
            slack = 1e-12 * longest * np.sqrt((some ** 2).sum(axis=1))
            row, at = np.nonzero(rough >= (cut - slack)[:, None])
            # summed alike for each pair, so that equal vectors get equal scores
            out.append(pd.DataFrame({"query_id": q["vec_id"].to_numpy()[a + row], "vec_id": ids[at],
                                     "score": (some[row] * xs[at]).sum(axis=1)}))
        return pd.concat(out).query("query_id != vec_id")

    found = dealt(asked, "j", n_asked, "i", n_index).cogroup(dealt(index, "i", n_index, "j", n_asked)).applyInPandas(
        compare, "query_id long, vec_id long, score double")
    return top_n_per_group(found, ["query_id"], [F.desc("score"), F.col("vec_id")], k, "rank").select(
        "query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by id, among all."""
    vectors = read_documents(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
