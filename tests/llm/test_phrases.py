"""Phrase counts and scores against a plain count over made-up sentences."""

import random
import re
from collections import Counter

import pytest

from cuadra.llm import phrases


def plain(rows, least, top, longest=4):
    """The same report by counting every phrase of every text in one dictionary."""
    f, n = Counter(), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                f.update((lang or "und", *words[k:k + size]) for k in range(len(words) - size + 1))
    found = {}
    for (lang, *w), a in f.items():
        if len(w) == 1 or a < least:
            continue
        around = [b for (other, *v), b in f.items() if other == lang and len(v) > len(w) and any(v[k:k + len(w)] == w for k in range(len(v)))]
        if any(100 * b >= 80 * a for b in around):
            continue
        cuts = [(2000000 * a // (f[lang, *w[:k]] + f[lang, *w[k:]]), k, f[lang, *w[:k]], f[lang, *w[k:]]) for k in range(1, len(w))]
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), left, right))
    return {(lang, k, p.decode(), -a, left, right, n[lang], -s) for lang, x in found.items()
            for k, (s, a, p, left, right) in enumerate(sorted(x)[:top], 1)}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = "New York City the THE a river Über 漢字 x\x01 of b".split(" ")
    made = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(rng.randint(1, 40))), ["en", "fr x", None][k % 3])
            for k in range(150)]
    return made + [(None, "en"), ("", "en"), (" .\t,", None), ("new york city of " * 3000, "en")] + [("the same passage again and again", "en")] * 40


@pytest.mark.parametrize("least,top,partitions", [(5, 2000, 1), (5, 2000, 37), (12, 7, 11)])
def test_same_as_a_plain_count(spark, rows, least, top, partitions):
    # counts mustn't depend on where the ranges are cut
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n long, phrase string").repartition(5)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    found = phrases.collocations(phrases.phrase_counts(docs, least), top).collect()
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {tuple(r) for r in found} == plain(rows, least, top) and len(found) == len({tuple(r) for r in found})


def test_counts_beyond_64_bits(spark):
    """Made-up counts so large that the products in the score pass 64 bits."""
    big = 3 * 10**18
    counts = spark.createDataFrame([("en", "", 2 * big), ("en", "a", big), ("en", "b", big - 1), ("en", "a b", big - 2)], "lang string, phrase string, n long")
    assert [tuple(r) for r in phrases.collocations(counts).collect()] == [
        ("en", 1, "a b", big - 2, big, big - 1, 2 * big, 2000000 * (big - 2) // (2 * big - 1))]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(phrases.phrase_counts(docs)).count() == 0
