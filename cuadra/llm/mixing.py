"""Mixing sources, languages and topics to target weights.

Tokens are summed over the cells of source, language and topic.  Iterative
proportional fitting rakes the cells until each of the three sums matches its
targets; the factor of its cell then tells how often a document is drawn.  The
draws add up to a budget of tokens: documents of cells that need more tokens
than they have are drawn more than once, and those of others not always.
"""

from __future__ import annotations

from collections.abc import Mapping
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.work import among_first, read_documents, written

MARGINS = ("source", "lang", "topic")
#: Most cells that are raked in one process; more than these are raked in Spark, by the same steps.
CELLS = 100_000
TOPICS, WIDTH, TOPIC_SAMPLE = 8, 64, 2000
#: How strongly rare values are lifted (1: not at all).
POWER = 0.8


def word_vector(text: str | None) -> tuple[np.ndarray, int]:
    """Hashed counts of the longer words of a whole text, as a unit vector, and the number of all words."""
    words = (text or "").lower().split()
    at = [crc32(w.encode("utf-8", "replace")) % WIDTH for w in words if len(w) > 4]
    v = np.sqrt(np.bincount(at, minlength=WIDTH)) if at else np.zeros(WIDTH)
    return v / (np.sqrt((v ** 2).sum()) or 1), len(words)


def learn_topics(docs: DataFrame, topics: int = TOPICS, sample: int = TOPIC_SAMPLE) -> np.ndarray:
    """Centres of ``topics`` groups of similar documents, by k-means over at most ``sample`` documents."""
    drawn = docs.select("doc_id").filter(among_first(docs.count(), sample)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).distinct()
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id", "left_semi")
    vector = F.udf(lambda t: word_vector(t)[0].tolist(), "array<double>")
    rows = texts.select("doc_id", vector("text").alias("v")).orderBy(F.xxhash64("doc_id"), "doc_id", "v").limit(sample).collect()
    x = np.array([r["v"] for r in rows]).reshape(-1, WIDTH)
    x = x[x.any(axis=1)]
    centres = x[:topics]  # in the order of a hash, so as good as random
    for _ in range(20 if len(x) else 0):
        near = np.argmax(x @ centres.T, axis=1)
        sums = np.stack([x[near == k].sum(axis=0) if (near == k).any() else c for k, c in enumerate(centres)])
        centres = sums / np.maximum(np.sqrt((sums ** 2).sum(axis=1, keepdims=True)), 1e-12)
    return centres


def with_topics(docs: DataFrame, centres: np.ndarray) -> DataFrame:
    """``docs`` with a struct ``_mix`` of ``source``, ``lang``, ``topic`` and ``n_tokens`` (words); nulls are ``(none)``."""
    @F.pandas_udf("topic string, n_tokens long")
    def topic(texts: pd.Series) -> pd.DataFrame:
        found = [word_vector(t) for t in texts]
        near = (np.stack([v for v, _ in found]) @ centres.T).argmax(axis=1) if len(centres) and found else np.zeros(len(found), int)
        return pd.DataFrame({"topic": near.astype(str), "n_tokens": [n for _, n in found]})

    named = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c)
    return docs.withColumn("_t", topic("text")).withColumn(
        "_mix", F.struct(named("source"), named("lang"), "_t.topic", "_t.n_tokens")).drop("_t")


def tempered_targets(cells: pd.DataFrame, power: float = POWER, margins=MARGINS) -> dict[str, dict[str, float]]:
    """Target shares that lift what is rare: a value's share of the tokens, raised to ``power``."""
    lifted = {c: cells.groupby(c)["n_tokens"].sum().astype(float) ** power for c in margins}
    return {c: (n / n.sum()).to_dict() for c, n in lifted.items()}


def rake(cells: pd.DataFrame, targets: Mapping[str, Mapping[str, float]], rounds: int = 200, tolerance: float = 1e-6) -> np.ndarray:
    """Factors for the cells' ``n_tokens`` after which the share of each value of each margin is its target.

    Factors have no upper limit.  Targets of values without tokens are left
    out, and the others share them.
    """
    tokens = cells["n_tokens"].to_numpy(float)
    factors = np.ones(len(cells))
    margins = []
    for c, shares in targets.items():
        codes, values = pd.factorize(cells[c])
        goal = np.array([shares.get(v, 0.0) for v in values])
        margins.append((codes, goal / goal.sum() * tokens.sum()))
    for _ in range(rounds):
        before = factors.copy()
        for codes, goal in margins:
            now = np.bincount(codes, tokens * factors, len(goal))
            factors *= np.divide(goal, now, out=np.ones_like(goal), where=now > 0)[codes]
        if np.abs(factors - before).max(initial=0) < tolerance:
            break
    return factors


def rake_in_spark(cells: DataFrame, power: float = POWER, rounds: int = 200, tolerance: float = 1e-6) -> DataFrame:
    """``cells`` with the ``factor`` that ``rake`` finds for tempered targets, for any number of cells and values."""
    total = cells.agg(F.sum("n_tokens")).first()[0]
    goals = {}
    for c in MARGINS:
        lifted = cells.groupBy(c).agg(F.pow(F.sum("n_tokens"), F.lit(power)).alias("_goal"))
        goals[c] = written(lifted.withColumn("_goal", F.col("_goal") * (total / lifted.agg(F.sum("_goal")).first()[0])), "mixing_targets")
    cells = cells.withColumn("factor", F.lit(1.0))
    for _ in range(rounds):
        cells = cells.withColumn("_before", F.col("factor"))
        for c, goal in goals.items():
            now = cells.groupBy(c).agg(F.sum(F.col("n_tokens") * F.col("factor")).alias("_now"))
            by = now.join(goal, c).select(c, F.when(F.col("_now") > 0, F.col("_goal") / F.col("_now")).otherwise(1.0).alias("_by"))
            cells = written(cells.join(by, c).withColumn("factor", F.col("factor") * F.col("_by")).drop("_by"), "raked_cells")
        moved = cells.agg(F.max(F.abs(F.col("factor") - F.col("_before")))).first()[0]
        cells = cells.drop("_before")
        if moved < tolerance:
            break
    return cells


def draw_rates(rows: DataFrame, power: float = POWER, budget: float = 1.0) -> DataFrame:
    """One row per cell with ``rate``: how often its documents are to be drawn on average.

    ``rows`` has the margins and ``n_tokens``.  Every value has a target of its own.
    All draws have ``budget`` times the tokens of ``rows``, so a rare cell takes
    only what its own tokens weigh from the others.
    """
    cells = written(rows.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("n_tokens")).filter("n_tokens > 0"), "mixed_cells")
    if cells.count() > CELLS:
        return rake_in_spark(cells, power).select(*MARGINS, (F.col("factor") * budget).alias("rate"))
    local = cells.toPandas()
    factors = rake(local, tempered_targets(local, power)) if len(local) else np.ones(0)
    rates = local[list(MARGINS)].assign(rate=factors * budget)
    return F.broadcast(rows.sparkSession.createDataFrame(list(rates.itertuples(index=False, name=None)),
                                                         ", ".join(f"{c} string" for c in MARGINS) + ", rate double"))


def drawn(rates: DataFrame, rows: DataFrame, seed: int = 7) -> DataFrame:
    """``rows`` with a struct ``_mix`` and a ``doc_id``, their ``rate`` and how many ``copies`` of them are drawn.

    Of a rate like 2.3, two copies are sure and a hash of the id decides on the
    third, so a document has the same fate in every run, and rows that share an
    id share it.  Documents without words have no weight to fit and are drawn once.
    """
    rates = rates.select(*[F.col(c).alias(f"_{c}") for c in MARGINS], "rate")
    same = [F.col(f"_mix.{c}") == F.col(f"_{c}") for c in MARGINS]
    luck = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(rates, same, "left").drop(*[f"_{c}" for c in MARGINS]).withColumn(
        "rate", F.when(F.col("_mix.n_tokens") > 0, F.coalesce("rate", F.lit(1.0))).otherwise(1.0)).withColumn(
        "copies", (F.floor("rate") + (luck < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))


def mix_documents(docs: DataFrame, power: float = POWER, budget: float = 1.0) -> DataFrame:
    """Source, language, topic, tokens and rate of each document, and how many ``copies`` of it are drawn; no rows for no documents."""
    rows = written(with_topics(docs, learn_topics(docs)).select("doc_id", "_mix"), "mixed_documents")
    return drawn(draw_rates(rows.select("_mix.*"), power, budget), rows).select("doc_id", "_mix.*", "rate", "copies")


def draw_documents(docs: DataFrame, power: float = POWER, budget: float = 1.0) -> DataFrame:
    """``docs`` as drawn, with its columns, each document as often as it has copies.

    The texts aren't shuffled unless there are very many cells.
    """
    rows = with_topics(docs, learn_topics(docs))
    flat = written(rows.select("_mix.*"), "mixed_documents")
    some = drawn(draw_rates(flat, power, budget), rows).filter("copies > 0")
    return some.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def run_mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, with how often each is drawn for a mix that lifts rare sources, languages and topics."""
    return mix_documents(read_documents(spark, base_dir))
