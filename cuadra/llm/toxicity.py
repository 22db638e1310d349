"""Toxicity scores from gradient-boosted trees over a few dense features of the whole text.

The lexicon of abusive words is learned from labelled documents as beginnings
of words, so that it also finds their inflections.  Trees then weigh how dense
such words are, how near they stand to a form of address, and the rates of
capitals, punctuation and disguised words; isotonic regression turns the
trees' margin into a probability.  The three steps learn from separate parts
of the labelled documents.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.work import among_first, read_documents, written

#: Most labelled documents to learn from.
SAMPLE = 20_000
#: Lengths of the beginnings in the lexicon, the least number of toxic documents that hold one, and how much
#: more frequent it must be in toxic documents than in others.
STEMS, LEAST, LIFT = (4, 5, 6), 4, 20
#: Forms of address in English, French, German and Spanish.
ADDRESS = frozenset("you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine deiner "
                    "ihr euch euer usted ustedes ti tus vosotros vuestro".split())
WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_][*@$0-9!#]+[^\W\d_]|\b(?:[^\W\d_][ .\-_*]){3,}[^\W\d_]\b|([^\W\d_])\1{3}")
FEATURES = ["hits", "density", "near_address", "capitals", "marks", "symbols", "disguised", "length"]


def stems(word: str) -> set[str]:
    return {word[:n] for n in STEMS if len(word) >= n}


def features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """The dense features of a whole text; all are 0 for a null or empty one."""
    text = text or ""
    words = WORD.findall(text.lower())
    a, b, c = STEMS
    hits = [i for i, w in enumerate(words) if w[:a] in lexicon or w[:b] in lexicon or w[:c] in lexicon]
    near = sum(any(w in ADDRESS for w in words[max(0, i - 5):i + 6]) for i in hits)
    n, size = max(1, len(words)), max(1, len(text))
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    letters = raw[65:91].sum() + raw[97:123].sum()
    symbols = raw[[35, 36, 37, 38, 42, 64]].sum()  # # $ % & * @
    return [float(min(len(hits), 20)), len(hits) / n, near / n, float(raw[65:91].sum() / max(1, letters)),
            float((raw[33] + raw[63]) / size), float(symbols / size), sum(1 for _ in DISGUISED.finditer(text)) / n, float(np.log1p(len(words)))]


def featured(docs: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """``doc_id`` and the features of each row, with ``toxic`` if there is such a column."""
    keep = ["doc_id", *[c for c in docs.columns if c == "toxic"]]

    def compute(batches):
        for b in batches:
            rows = np.array([features(t, lexicon) for t in b.column("text").to_pylist()], float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in keep), *(pa.array(x) for x in rows.T)], [*keep, *FEATURES])

    kinds = ", ".join([f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep] + [f"{c} double" for c in FEATURES])
    return docs.select(*keep, "text").mapInArrow(compute, kinds)


def learn_lexicon(labelled: DataFrame) -> frozenset[str]:
    """Beginnings of words that are much more frequent in toxic documents than in others."""
    def begun(batches):
        for b in batches:
            for text, toxic in zip(b.column("text").to_pylist(), b.column("toxic").to_pylist()):
                found = set().union(*map(stems, set(WORD.findall((text or "").lower()))))
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([toxic] * len(found), pa.int32())], ["stem", "toxic"])

    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    bad, good = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    counts = labelled.select("text", "toxic").mapInArrow(begun, "stem string, toxic int").groupBy("stem").agg(bad.alias("bad"), good.alias("good"))
    lift = (F.col("bad") + 0.5) / (sizes.get(1, 0) + 1) / ((F.col("good") + 0.5) / (sizes.get(0, 0) + 1))
    found = {r["stem"] for r in counts.filter((F.col("bad") >= LEAST) & (lift >= LIFT)).orderBy(F.desc("bad"), "stem").limit(5000).collect()}
    return frozenset(s for s in found if not any(s[:n] in found for n in STEMS if n < len(s)))


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` (0 or 1) of at most ``sample`` labelled documents, drawn by a hash of the id."""
    known = labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    some = known.filter(among_first(known.count(), sample)) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) of each row of ``docs``.

    ``labelled`` has ``doc_id``, ``text`` and ``toxic``.  If it lacks one of
    the two classes in some part, every document gets the share of toxic ones.
    """
    labelled = written(labelled.select("doc_id", "text", "toxic"), "labelled_documents")
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4))
    lexicon = learn_lexicon(labelled.filter(part < 2))
    train = written(featured(labelled.filter(part >= 2), lexicon), "toxicity_features").withColumn("part", part)
    sizes = {(r["part"], r["toxic"]): r["count"] for r in train.groupBy("part", "toxic").count().collect()}
    rows = featured(docs.select("doc_id", "text"), lexicon)
    if len(sizes) < 4:
        share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
        score = rows.select("doc_id", F.lit(float(share)).alias("score"))
    else:
        vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
        trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=1, minInstancesPerNode=3).fit(
            vector.transform(train.filter("part = 2")))
        margin = lambda x: trees.transform(vector.transform(x)).withColumn("margin", vector_to_array("rawPrediction")[1]).drop("features")
        curve = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="score").fit(margin(train.filter("part = 3")).drop("prediction"))
        score = curve.transform(margin(rows).drop("prediction")).select("doc_id", "score", "margin")
        # equal steps of the curve stay in the order of the margin
        score = score.select("doc_id", (0.998 * F.col("score") + 0.002 / (1 + F.exp(-2 * F.col("margin")))).alias("score"))
    return score.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones outside one fold of ids."""
    docs = read_documents(spark, base_dir)
    out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labelled = labelled_sample(docs, read_documents(spark, base_dir, "labels").filter(~out))
    return score_toxicity(docs, labelled).select("doc_id", out.alias("held_out"), "score", "predicted")
