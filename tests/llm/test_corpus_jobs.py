"""Each job against a plain version of the same rule, on small made-up documents with odd rows among them."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cuadra.llm import exact_dedup, language, mixing, neighbours, packing, sharding, simhash, token_files, tokens, tool_calls, toxicity
from cuadra.llm.work import work_folder

SCHEMA = "doc_id long, text string, lang string, source string, length long, row long, digest string"
WORDS = {"en": "the of and house river water light stone window garden".split(), "fr": "le la une maison rivière eau lumière pierre fenêtre jardin".split()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    out = [(k, " ".join(rng.choices(WORDS[lang], k=rng.randint(5, 60))), lang, f"s{k % 3}") for k in range(60) for lang in [("en", "fr")[k % 2]]]
    odd = [None, "", " \t\n ", "a", "a  b\n c", " lead and trail ", "Ünïcode ΑΣ 漢字 <|endoftext|>", out[4][1], out[4][1] + " ", out[4][1].upper(), "river " * 9000]
    return out + [(100 + k, t, None, None) for k, t in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # columns with names that the jobs use inside
    return spark.createDataFrame([(*r, None, 1, "x") for r in rows], SCHEMA)


def ids_of(file, text, end):
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    t.encode_special_tokens = True
    return np.array([*t.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_tokenizers_agree(rows):
    texts = [t or "" for _, t, *_ in rows] + ["x" * 300 + " y", "it's  'll be \u0085 \x1c z", "a | b|c"]
    for file, fast in (("byte_bpe_50k.json", "byte_bpe_50k.json"), ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken"), ("word_bpe_49k.json", "word_bpe_49k.json")):
        found = tokens.tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], fast)).encode(texts)
        assert found == [ids_of(file, t, 0)[:-1].tobytes() for t in texts]


def test_special_tokens(rows):
    """Where their strings are named, special tokens are single ids, as the tokenizer's own call gives them."""
    texts = [t or "" for _, t, *_ in rows] + ["<|endoftext|>", "a <|endoftext|> b", "x<|endoftext|><|startoftext|>  y z", "<|ENDOFTEXT|> a b", "a  <|endoftext|>\n"]
    for file, fast, special in (("byte_bpe_50k.json", "byte_bpe_50k.tiktoken", {"<|endoftext|>": 50256}),
                                ("word_bpe_49k.json", "word_bpe_49k.json", {"<|startoftext|>": 49406, "<|endoftext|>": 49407})):
        plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
        found = tokens.tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], fast), tuple(special.items())).encode(texts)
        assert found == [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_very_long_white_space(monkeypatch):
    """Runs of white space of any length give the ids that a single piece has, and a word keeps the space before it."""
    fast, slow = (tokens.tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{kind}")) for kind in ("tiktoken", "json"))
    assert len(fast.encode([" " * 2_000_000 + "x"])[0]) > 0
    monkeypatch.setattr(tokens, "BLANK", 5)
    monkeypatch.setattr(tokens, "BLANKS", regex.compile(r"\p{White_Space}{5,}"))
    texts = [" " * 9, "a" + " " * 9 + "b", "a" + "\n" * 9 + "b c" + " \t" * 9, " " * 9 + "\u3000b", "a" + " " * 5 + "1" + " " * 6 + "\n."]
    assert fast.encode(texts) == slow.encode(texts)


def test_packing(docs, rows):
    pieces = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), 64)
    found, whole, filled = packing.pack(pieces, 64).collect(), defaultdict(list), defaultdict(list)
    for r in sorted(found, key=lambda r: (r.doc_id, r.piece)):
        assert r.length == 64 or r.piece == 0 and r.length < 64
        assert r.start == sum(len(x) // 4 for x in whole[r.doc_id])
        whole[r.doc_id].append(bytes(r.ids))
        filled[r.sequence_id].append((r.offset, r.length))
    assert {k: b"".join(v) for k, v in whole.items()} == {k: ids_of("byte_bpe_50k.json", t, 0).tobytes() for k, t, *_ in rows}
    for parts in filled.values():
        assert [o for o, _ in sorted(parts)] == [0, *np.cumsum([n for _, n in sorted(parts)])[:-1]]
        assert sum(n for _, n in parts) <= 64
    assert len(filled) <= 1.05 * sum(r.length for r in found) / 64 + 1


def test_packed_sequences_hold_the_ids(spark, docs, rows):
    """The sequences give back the ids of every document, and the digests are those of its pieces."""
    sequences = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), 64).cache()
    whole, digests = defaultdict(dict), {}
    for s in sequences.collect():
        assert len(s.ids) == 4 * sum(p.length for p in s.pieces) <= 4 * 64
        for p in s.pieces:
            whole[p.doc_id][p.piece] = bytes(s.ids[4 * p.offset:4 * (p.offset + p.length)])
            digests[p.doc_id, p.piece] = (s.sequence_id, p.offset, zlib.crc32(whole[p.doc_id][p.piece]))
    assert {k: b"".join(v[n] for n in sorted(v)) for k, v in whole.items()} == {k: ids_of("byte_bpe_50k.json", t, 0).tobytes() for k, t, *_ in rows}
    assert {(r.doc_id, r.piece): (r.sequence_id, r.offset, r.ids_crc32) for r in packing.piece_digests(sequences).collect()} == digests


def test_token_files(spark, docs, rows):
    folder = work_folder(spark, "test_token_files")
    token_files.write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    start, found = 0, {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}
    for k, t, *_ in sorted(rows):
        ids = ids_of("word_bpe_49k.json", t, 1)
        assert (found[k].start, found[k].n_tokens, bytes(found[k].ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for k, t, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), k))
    expected = {(k, min(g)[1], len(g), k == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, k in g}
    assert {tuple(r)[:5] for r in exact_dedup.exact_duplicates(docs).collect()} == expected
    # a digest of one letter: nearly all texts collide, and their bytes decide
    short = exact_dedup.exact_duplicates(docs, lambda t: exact_dedup.sha256(t).substr(1, 1))
    assert {tuple(r)[:5] for r in short.collect()} == expected
    assert exact_dedup.drop_exact_duplicates(docs).count() == len(groups)


def test_near_duplicates(spark, docs, rows):
    def plain(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        h = [xxhash.xxh64_intdigest(" ".join(w[k:k + 3]).encode(), 42) for k in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {k: int(r.fingerprint, 16) for k, r in found.items()} == {k: plain(t) for k, t, *_ in rows}
    # links between chosen fingerprints, in chains of steps of up to 4 bits
    rng, fps = random.Random(5), []
    for _ in range(40):
        x = rng.getrandbits(64)
        for _ in range(8):
            x ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4])))
            fps.append(x)
    signed = sorted({x - (1 << 64) if x >> 63 else x for x in fps})
    table = spark.createDataFrame([(x,) for x in signed], "fp long")
    root = {r.node: r.root for r in simhash.connected_components(simhash.links(simhash.with_neighbours(table))).collect()}
    label = {x: x for x in signed}
    for _ in signed:
        new = {x: min(label[y] for y in signed if (x ^ y & (1 << 64) - 1).bit_count() <= 3 or ((x ^ y) & (1 << 64) - 1).bit_count() <= 3) for x in signed}
        if new == label:
            break
        label = new
    assert {x: root.get(x, x) for x in signed} == label


def test_near_duplicate_filter_with_repeated_and_missing_ids(spark):
    text = " ".join(map(str, range(300)))
    other = " ".join(map(str, range(900, 1200)))
    table = spark.createDataFrame([(5, text), (5, text + "  "), (3, text.replace(" ", "\n")), (3, other), (None, other), (None, "a b c"), (None, "d e f")],
                                  "doc_id long, text string")
    kept = simhash.drop_near_duplicates(table).collect()
    # the row with the least id of each group; the two last texts resemble none
    assert sorted((r.doc_id or 0, r.text[:3]) for r in kept) == [(0, "a b"), (0, "d e"), (3, "0\n1"), (3, "900")]


def test_sharding(docs, rows):
    found = {r.doc_id: r for r in sharding.shard_documents(docs, 4).collect()}
    slots, texts = defaultdict(list), defaultdict(set)
    for k, t, *_ in rows:
        assert (found[k].size, found[k].text_crc32) == (len((t or "").encode()) + 16, zlib.crc32((t or "").encode()))
        slots[found[k].shard].append(found[k].slot)
        texts[t or ""].add(found[k].shard)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values()) and all(len(v) == 1 for v in texts.values())
    sizes = np.random.default_rng(1).integers(1, 100, 30)
    least = min(max(map(sum, np.split(sizes, [a, b]))) for a in range(31) for b in range(a, 31))
    assert sharding.smallest_capacity(sizes, 3) == least == max(map(sum, np.split(sizes, sharding.cut_points(sizes, 3))))


def test_languages(docs, rows):
    found = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang, _ in rows if lang)
    assert [found[k].lang_pred for k in (100, 101, 102)] == ["und"] * 3
    assert language.keep_known_languages(docs).columns == docs.columns


def test_raking_meets_the_targets(docs):
    import pandas as pd
    cells = pd.DataFrame({"a": list("xxyy"), "b": list("pqpq"), "n_tokens": [400, 300, 200, 100]})
    goal = {"a": {"x": 0.6, "y": 0.4}, "b": {"p": 0.5, "q": 0.5}}
    raked = cells.assign(n=cells["n_tokens"] * mixing.rake(cells, goal))
    for c, shares in goal.items():
        assert (raked.groupby(c)["n"].sum() / raked["n"].sum()).to_dict() == pytest.approx(shares, abs=1e-4)
    # a rare value asks for nearly four times its tokens
    rare = pd.DataFrame({"a": [f"s{k}" for k in range(22)], "n_tokens": [333_300, *[33_330] * 20, 100]})
    goal = mixing.tempered_targets(rare, margins=["a"])
    raked = rare["n_tokens"] * mixing.rake(rare, goal)
    assert (raked / raked.sum()).tolist() == pytest.approx([goal["a"][v] for v in rare["a"]], rel=1e-4)
    assert mixing.mix_documents(docs).count() == docs.count()


def test_every_source_has_its_own_target(spark, monkeypatch):
    """Equal sources are drawn alike, however many there are, and raking in Spark finds the same chances."""
    equal = spark.range(500).select(F.format_string("s%03d", "id").alias("source"), F.lit("en").alias("lang"), F.lit("0").alias("topic"), F.lit(10).alias("n_tokens"))
    assert [r.rate for r in mixing.draw_rates(equal).collect()] == pytest.approx([1.0] * 500)
    mixed = spark.range(60).selectExpr("concat('s', id % 5) source", "if(id % 7 < 3, 'en', 'fr') lang", "string(id % 3) topic", "1 + id * id % 50 n_tokens")
    here = {r[:3]: r.rate for r in mixing.draw_rates(mixed).collect()}
    monkeypatch.setattr(mixing, "CELLS", 0)
    assert {r[:3]: r.rate for r in mixing.draw_rates(mixed).collect()} == pytest.approx(here, abs=1e-5)


def test_neighbours(spark):
    v = np.random.default_rng(2).normal(size=(300, 16))
    v[7] = v[6]
    rows = [(k, x.tolist()) for k, x in enumerate(v)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    best = {k: [x for x in np.lexsort((np.arange(300), -(v @ v[k]))) if x != k][:10] for k in range(0, 300, 20)}
    assert found.keys() == best.keys() and np.mean([len(set(found[k]) & set(best[k])) / 10 for k in best]) >= 0.9


def test_neighbours_are_complete(spark):
    """Every list is full and right, with few vectors and with norms that differ by up to a hundred times."""
    rng = np.random.default_rng(4)
    for n in (15, 3000):
        v = rng.normal(size=(n, 64))
        v *= (np.exp(rng.normal(size=n)) / np.sqrt((v ** 2).sum(axis=1)))[:, None]
        v[3] *= 10
        table = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(v)], "vec_id long, embedding array<double>")
        found = defaultdict(list)
        for r in neighbours.nearest_neighbours(table, table.filter("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
            found[r.query_id].append(r.vec_id)
        assert found == {k: [x for x in np.argsort(-(v @ v[k])) if x != k][:20] for k in range(0, n, 10)}


def test_toxicity(spark):
    # made-up labelled texts: one invented word marks the toxic ones
    rng = random.Random(1)
    made = [(k, " ".join(rng.choices(WORDS["en"], k=30) + ["grumphead"] * (k % 4 == 0)), int(k % 4 == 0)) for k in range(400)]
    labelled = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    scored = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame([(1, "you grumpheads"), (2, "the river"), (3, None)], "doc_id long, text string"), labelled).collect()}
    assert [scored[k].predicted for k in (1, 2, 3)] == [1, 0, 0] and all(0 <= r.score <= 1 for r in scored.values())


def test_tool_calls(spark):
    # made-up calls: one refers to a later turn, two to each other, one has no result and one a wrong argument
    calls = spark.createDataFrame([(1, 1, "a", "add", '{"y": 2, "x": 1}', ["b"]), (1, 3, "b", "add", '{"x": 1}', []), (1, 5, "c", "add", '{"x": "1"}', ["d"]),
                                   (1, 7, "d", "add", "{}", ["c"]), (2, 1, "a", "add", '{"x": "1"}', None), (2, 2, "b", "other", "no", [])],
                                  "conv_id long, turn long, call_id string, name string, arguments string, refers_to array<string>")
    results = spark.createDataFrame([(1, 2, "a", "3"), (9, 1, "a", "0")], "conv_id long, turn long, call_id string, content string")
    schema = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}}
    found = {(r.conv_id, r.position): r for r in tool_calls.link_tool_calls(calls, results, schema).collect()}
    assert [(found[k].call_id, found[k].status) for k in sorted(found)] == [
        ("b", "no result"), ("a", "ok"), ("c", "circular"), ("d", "circular"), ("a", "bad arguments"), ("b", "unknown tool")]
    assert found[1, 1].json == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'


def test_tool_calls_without_identifier(spark):
    # made-up calls: three lack an identifier, two of them alike
    calls = spark.createDataFrame([(1, 1, None, "add", "{}", []), (1, 1, None, "add", "{}", []), (1, 2, "a", "add", "{}", []), (None, 1, "a", "add", "{}", [])],
                                  "conv_id long, turn long, call_id string, name string, arguments string, refers_to array<string>")
    results = spark.createDataFrame([(1, 3, "a", "3"), (1, 3, None, "4")], "conv_id long, turn long, call_id string, content string")
    found = [(r.conv_id, r.position, r.call_id, r.status) for r in tool_calls.link_tool_calls(calls, results, {"add": {}}).collect()]
    assert sorted(found, key=str) == [(1, 0, "a", "ok"), (1, 1, None, "no identifier"), (1, 2, None, "no identifier"), (None, None, "a", "no identifier")]


def test_mix_reaches_its_targets(spark):
    """Over made-up documents, drawn shares are those wanted for every source, language and topic, and a stray document changes little."""
    rng = random.Random(6)
    pick = lambda: (rng.choices(["a", "b", "c", "d"], [70, 20, 9, 1])[0], rng.choices(["en", "fr"], [9, 1])[0])
    # the words don't depend on the language, or the targets of topics and languages would contradict each other
    made = [(k, " ".join(rng.choices(WORDS[rng.choice(["en", "fr"])], k=rng.randint(5, 40))), lang, source) for k, (source, lang) in enumerate(pick() for _ in range(12000))]
    total = {}
    for name, more in (("made", []), ("stray", [(-1, "stray words", "xx", "once")])):
        rows = mixing.mix_documents(spark.createDataFrame(made + more, "doc_id long, text string, lang string, source string")).toPandas()
        total[name] = (rows["n_tokens"] * rows["copies"]).sum()
        if not more:
            for margin, goal in mixing.tempered_targets(rows).items():
                reached = (rows["n_tokens"] * rows["copies"]).groupby(rows[margin]).sum() / total[name]
                assert reached.to_dict() == pytest.approx(goal, rel=0.1, abs=0.005), margin
            assert total[name] == pytest.approx(rows["n_tokens"].sum(), rel=0.01) and rows["copies"].max() > 1
    assert total["stray"] == pytest.approx(total["made"], rel=0.01)


def test_empty_tables(docs):
    none = docs.limit(0)
    for job in (exact_dedup.exact_duplicates, simhash.near_duplicates, sharding.shard_documents, language.identify_languages, mixing.mix_documents):
        assert job(none).count() == 0, job


def test_pipeline(spark, docs, rows, tmp_path):
    """Every stage but the last keeps the columns; what comes out was kept by all, once, and fills its sequences."""
    docs.write.parquet(str(tmp_path / "some" / "documents.parquet"))
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path / "some")).columns == docs.columns
    sequences = corpus_pipeline.run(spark, str(tmp_path / "some")).collect()
    assert all(len(s.ids) == 4 * sum(p.length for p in s.pieces) for s in sequences)
    pieces = [(s.sequence_id, p) for s in sequences for p in s.pieces]
    texts = {k: "".join((t or "").split()) for k, t, *_ in rows}
    kept = {p.doc_id for _, p in pieces}
    assert kept and len({texts[k] for k in kept}) == len(kept) and "" not in {texts[k] for k in kept}
    ends = defaultdict(int)
    for sequence, p in sorted(pieces, key=lambda x: (x[0], x[1].offset)):
        assert p.offset == ends[sequence]
        ends[sequence] += p.length
    assert max(ends.values()) <= 2048
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
