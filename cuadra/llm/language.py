"""Language identification by rank-order profiles of letter n-grams (Cavnar and Trenkle, 1994).

A language's profile lists its most frequent sequences of one to three
letters.  A document's own list is compared with each profile: the distance
sums how far each n-gram is out of place, and the nearest language wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.work import among_first, read_documents
from cuadra.operators.ranking import top_n_per_group

#: Length of the profiles, and most documents of a language that one is learned from.
PROFILE, SAMPLE = 400, 1000
UNKNOWN = "und"
#: Documents that share less than this with every profile are in none of the languages.
LEAST_SCORE = 0.1
NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
LETTER = regex.compile(r"\p{L}")


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a whole text as numbers (21 bits a character), and how often each occurs."""
    if not text or not LETTER.search(text):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a = np.frombuffer(f" {NOT_LETTERS.sub(' ', text.lower()).strip()} ".encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
    return np.unique(np.concatenate([a, a[:-1] << 21 | a[1:], a[:-2] << 42 | a[1:-1] << 21 | a[2:]]), return_counts=True)


@dataclass(frozen=True)
class Profiles:
    """Places of n-grams in the languages' profiles: ``places[i, k]`` is that of ``grams[i]`` in ``languages[k]``."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is: 1 for the same order, 0 if no n-gram is shared."""
        grams, counts = ngrams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        grams = grams[np.argsort(-counts, kind="stable")[:PROFILE]]
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        places = np.where((self.grams[at] == grams)[:, None], self.places[at], PROFILE)
        away = np.where(places < PROFILE, np.minimum(np.abs(places - np.arange(len(grams))[:, None]), PROFILE), PROFILE).sum(axis=0)
        best = int(np.argmin(away))
        return self.languages[best], 1 - float(away[best]) / (PROFILE * len(grams))


def learn_profiles(labelled: DataFrame, sample: int = SAMPLE) -> Profiles:
    """Profiles of the languages in ``labelled`` (doc_id, text, lang), from at most ``sample`` documents of each.

    The documents are drawn by a hash of their id.  Rows without a language
    teach nothing.
    """
    known = labelled.filter("lang is not null").select("doc_id", "text", "lang")
    few = known.select("doc_id", "lang").join(F.broadcast(known.groupBy("lang").count()), "lang").filter(among_first("count", sample))
    drawn = top_n_per_group(few, ["lang"], [F.xxhash64("doc_id"), F.col("doc_id")], sample)
    some = known.join(F.broadcast(drawn.select("doc_id").distinct()), "doc_id", "left_semi")

    def counted(batches):
        for b in batches:
            for lang, rows in pd.DataFrame({"lang": b.column(1).to_pylist(), "text": b.column(0).to_pylist()}).groupby("lang"):
                found = [ngrams(t) for t in rows["text"]]
                total = pd.Series(np.concatenate([n for _, n in found])).groupby(np.concatenate([g for g, _ in found])).sum()
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(total), pa.string()), pa.array(total.index.to_numpy(), pa.int64()),
                                                  pa.array(total.to_numpy(), pa.int64())], ["lang", "gram", "n"])

    totals = some.select("text", "lang").mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top = top_n_per_group(totals, ["lang"], [F.desc("n"), F.col("gram")], PROFILE, "place").toPandas()
    languages, grams = sorted(top["lang"].unique()), np.sort(top["gram"].unique().astype(np.int64))
    places = np.full((len(grams), len(languages)), PROFILE, dtype=np.int64)
    places[np.searchsorted(grams, top["gram"]), [languages.index(x) for x in top["lang"]]] = top["place"] - 1
    return Profiles(languages, grams, places)


def language_of(profiles: Profiles, text: str | Column = "text") -> Column:
    """A column ``struct(lang_pred, score)`` for a text column; null texts and texts without letters are ``und``."""
    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.nearest(t) for t in texts], columns=["lang_pred", "score"])

    return nearest(text)


def identify_languages(docs: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """The language of each of ``docs``, learned from the documents outside one fold of ids."""
    out = (F.crc32(F.col("doc_id").cast("string")) % folds == held_out).alias("held_out")
    profiles = learn_profiles(docs.filter(~out))
    return docs.select("doc_id", out, language_of(profiles).alias("_l")).select("doc_id", "held_out", "_l.lang_pred", "_l.score")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without those that have no letters or resemble none of the languages that ``lang`` names."""
    found = docs.withColumn("_l", language_of(learn_profiles(docs)))
    return found.filter((F.col("_l.lang_pred") != UNKNOWN) & (F.col("_l.score") >= LEAST_SCORE)).select(*docs.columns)


def run_identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(read_documents(spark, base_dir))
