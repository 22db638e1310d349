"""Word pairs, triples and quadruples that stand together far more often than their parts alone.

Each word opens a window of itself and the words after it.  The windows leave
the tasks in sorted runs and are merged by range partitions, so that all
phrases with a common beginning lie side by side, and one pass over a
partition counts every beginning, from single words to whole windows.  The counts of frequent phrases then run in two
orders, by their first words and by their last, and merge joins read from
these streams how often the parts left and right of each cut occur, and how
often a phrase has one word more.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.work import read_documents, written
from cuadra.operators.ranking import top_n_per_group

#: No phrase reaches over one of these characters.
BREAKS = re.compile(b"[.,;:!?\n-\r]+")
#: Words whose windows a task sorts together before they leave it.
WORDS = 500_000
#: Parts of a language's phrases that are ranked apart before the best of all are.
PARTS = 64


def sorted_windows(lang: str, words: list[bytes | None], longest: int) -> pa.RecordBatch:
    """The phrases of up to ``longest`` words that the words open, in order, each with its number.

    ``words`` has as many nulls after each piece as keep its windows from reaching the next.
    A key is the language, a line feed, and words with a space after each.
    """
    flat = pa.array(words, pa.binary())
    n = len(flat) - longest + 1
    some = [flat.slice(k, n) for k in range(longest)]
    windows = pc.binary_join_element_wise(*some, pa.scalar(b" "), null_handling="skip").filter(some[0].is_valid())
    runs = pc.run_end_encode(windows.take(pc.sort_indices(windows)))
    keys = pc.binary_join_element_wise(pa.scalar(lang.encode() + b"\n"), runs.values, pa.scalar(b" "), pa.scalar(b""))
    return pa.RecordBatch.from_arrays([keys.cast(pa.string()), pa.array(np.diff(runs.run_ends.to_numpy(), prepend=0), pa.int64())], ["key", "n"])


def read_windows(batches: Iterable[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    """The windows of (text, lang) rows: white space parts words, ``BREAKS`` part pieces, A to Z are lowered."""
    gap = [None] * (longest - 1)
    words: dict[str, list[bytes | None]] = {}
    total = 0
    for batch in batches:
        for text, lang in zip(batch.column(0).cast(pa.binary()), batch.column(1)):
            held = words.setdefault(lang.as_py(), [])
            for piece in BREAKS.split(text.as_py().lower()):
                if found := piece.split():
                    held += found
                    held += gap
                    total += len(found)
                if total > WORDS:
                    yield from (sorted_windows(x, some, longest) for x, some in words.items() if some)
                    words, total = {lang.as_py(): (held := [])}, 0
    yield from (sorted_windows(x, some, longest) for x, some in words.items() if some)


def count_beginnings(batches: Iterable[pa.RecordBatch], least: int, longest: int) -> Iterator[pa.RecordBatch]:
    """How often the beginnings of sorted keys occur, if ``least`` times or more in a batch.

    What the first or last key of a batch begins with may go on in the batch
    beside it, and so is given however rare it is.  The counts of a beginning
    in several batches add up to all its occurrences.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, n = batch.column(0), batch.column(1).to_numpy()
        split = pc.split_pattern(keys, "\n", max_splits=1, reverse=True)
        lang, phrase = pc.list_element(split, 0), pc.list_element(split, 1)
        words = pc.split_pattern(phrase, " ")  # the last one is empty, as a space ends the phrase
        flat, at, size = words.flatten(), words.offsets.to_numpy()[:-1] - words.offsets[0].as_py(), pc.list_value_length(words).to_numpy() - 1
        new = np.ones(len(keys), bool)
        new[1:] = pc.not_equal(lang.slice(1), lang.slice(0, len(keys) - 1)).to_numpy(zero_copy_only=False)
        found = []
        for k in range(longest + 1):
            if k:
                word = flat.take(pa.array(np.where(size >= k, at + k - 1, 0)))
                new[1:] |= pc.not_equal(word.slice(1), word.slice(0, len(keys) - 1)).to_numpy(zero_copy_only=False) | (size[1:] < k) | (size[:-1] < k)
            starts = np.flatnonzero(new)
            total = np.add.reduceat(n, starts)
            keep = (total >= least) & (size[starts] >= k)
            keep[[0, -1]] = size[starts[[0, -1]]] >= k
            found += [(lang[i].as_py(), " ".join(flat[at[i] + j].as_py() for j in range(k)), t) for i, t in zip(starts[keep].tolist(), total[keep].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.string(), pa.int64()))],
                                         ["lang", "phrase", "n"])


def range_bounds(texts: DataFrame, ranges: int, longest: int, sample: int = 20, every: int = 100) -> list[str]:
    """Keys that part all windows into about equal ranges: quantiles of every hundredth window of about ``sample`` documents a range.

    Only the tasks' sizes depend on them, no count does.
    """
    share = min(1.0, sample * ranges / max(1, texts.count()))
    thin = lambda batches: (run.take(pa.array(range(len(run) % every, len(run), every), pa.int64())) for run in read_windows(batches, longest))
    keys = sorted(r.key for r in texts.sample(share, seed=1).mapInArrow(thin, "key string, n long").select("key").collect())
    return [keys[k * len(keys) // ranges] for k in range(1, ranges)] if keys else []


def phrase_counts(docs: DataFrame, least: int = 30, longest: int = 4) -> DataFrame:
    """``lang``, ``phrase`` and ``n``: every phrase of up to ``longest`` words that occurs ``least`` times, by language.

    Overlapping occurrences count.  The empty phrase has the number of all
    words of the language.  A null text has no words, a null language is ``und``.
    """
    texts = docs.select(F.coalesce("text", F.lit("")), F.coalesce("lang", F.lit("und")))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = range_bounds(texts, ranges, longest)

    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in read_windows(batches, longest):
            starts = [bisect_left(range(len(run)), b, key=lambda k: run.column(0)[k].as_py()) for b in bounds]
            part = np.cumsum(np.bincount(np.array(starts, int), minlength=len(run) + 1))[:len(run)]
            yield run.append_column("part", pa.array(part, pa.int32()))

    windows = texts.mapInArrow(dealt, "key string, n long, part int")
    partly = windows.repartitionById(ranges, "part").sortWithinPartitions("key").select("key", "n").mapInArrow(
        lambda batches: count_beginnings(batches, least, longest), "lang string, phrase string, n long")
    return partly.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(counts: DataFrame, top: int = 2000, inside: int = 80) -> DataFrame:
    """The ``top`` phrases of each language by how closely their parts belong together.

    ``a`` counts the phrase, ``l`` and ``r`` the parts left and right of its
    weakest cut (of equal ones the first), ``n`` all words.  ``score`` is
    2,000,000 a / (l + r), rounded down.  A phrase is left out if a longer one
    around it has ``inside`` percent of its occurrences or more: then one with
    a single word more has them as well, so only those are looked at.
    """
    counts = written(counts, "phrase_counts")
    words = F.size(F.split("phrase", " "))
    phrases = counts.filter(words > 1).withColumn("_words", words)
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n)).hint("merge")

    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "_words", F.explode(F.sequence(F.lit(1), F.col("_words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring_index(phrase, ' ', k - _words)"))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr("2000000BD * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut"))

    shorter = F.array(F.expr("substring_index(phrase, ' ', _words - 1)"), F.expr("substring_index(phrase, ' ', 1 - _words)"))
    longer = phrases.filter("_words > 2").select("lang", F.explode(shorter).alias("phrase"), "n").groupBy("lang", "phrase").agg(
        F.max("n").alias("_longer"))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    whole = weakest.join(longer.hint("merge"), ["lang", "phrase"], "left").filter(
        F.col("_longer").isNull() | (wide("_longer") * 100 < wide("a") * inside))
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # the best of each of PARTS parts first, so that no task sorts all phrases of a language
    some = top_n_per_group(whole.select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)).alias("_part")),
                           ["lang", "_part"], order, top, "rank")
    best = top_n_per_group(some.drop("rank", "_part"), ["lang"], order, top, "rank")
    return best.join(counts.filter("phrase = ''").select("lang", "n"), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 closest phrases of each language over all documents."""
    return collocations(phrase_counts(read_documents(spark, base_dir)))
