"""The corpus operators against plain Python versions, on small made-up rows.

The rows hold null ids and texts, empty and blank texts, one long text, exact and
near copies, a repeated row, and extra columns named like those that operators add.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlytics.llm import byte_dedup, fingerprints, mixing, ngram_join, packing, quality, token_counts, top_k, warc, word_dedup
from playlytics.llm.components import components

SCHEMA = ("doc_id long, text string, source string, kept string, removed int, score string, copies int, "
          "tilt int, n_tokens string, sequence_id string, `group` int, `a.b` int, threshold int, chance int, `row` int, name int")
LAST = 2**63 - 1


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts():
    rng = random.Random(5)
    vocabulary = [rng.choice("aàbcdeßfg") * rng.randint(1, 3) + rng.choice(["", "X", "y", "文"]) for _ in range(60)]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    base, passage = say(120), say(40)
    texts = [base, base, base.replace(" ", "\n", 1), base + " more", passage + " " + say(50), say(30) + "\t" + passage,
             say(2000) + passage * 3, "", None, " \n ", "one", "One", "two words", "z" * 700, "z" * 350 + "文" * 80, say(12), say(13)]
    changed = base.split(" ")
    for _ in range(25):
        changed = [w if rng.random() > 0.006 else "changed" for w in changed]
        texts.append(" ".join(changed))
    return texts


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    rows = [(i * 3, t, ["s1", "s2", None][i % 3]) for i, t in enumerate(texts)]
    return rows + [(None, texts[0], "s1"), rows[4]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "k", 1, "x", 2, 3, "y", "z", 4, 5, 6, 7, 8, 9) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def in_order(rows):
    """Different rows by id, null last."""
    return sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0))


def test_bytes_that_started_earlier_go(docs, rows, empty):
    seen, want = set(), {}
    for doc, text, _ in in_order(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        edges = np.flatnonzero(np.diff(np.r_[0, gone, 0]))
        want[doc] = (bytes(np.frombuffer(data, np.uint8)[~gone]), [tuple(x) for x in edges.reshape(-1, 2).tolist()])
    got = byte_dedup.remove_repeated_bytes(docs).collect()
    assert len(got) == len(rows) and got[0]["a.b"] == 5
    for row in got:
        assert (bytes(row.kept), [tuple(s) for s in row.removed]) == want[row.doc_id]
    assert byte_dedup.remove_repeated_bytes(empty).count() == 0


def test_cut_characters_go_and_others_stay(spark):
    text = "aé文😀\ufffdb文"
    size = len(text.encode())
    cuts = [(a, b) for a in range(size) for b in range(a + 1, size + 1)]
    df = spark.createDataFrame([(text, [c]) for c in cuts], "t string, s array<struct<start: long, end: long>>")
    got = [r[0] for r in df.coalesce(1).select(byte_dedup.kept_text(F.col("t"), F.col("s"))).collect()]
    data = text.encode()
    assert got == [data[:a].decode(errors="ignore") + data[b:].decode(errors="ignore") for a, b in cuts]


def test_words_of_earlier_documents_go(docs, rows, empty):
    first, want = {}, {}
    for doc, text, _ in in_order(rows):
        w, rank = words(text), LAST if doc is None else doc
        gone = [False] * len(w)
        for i in range(len(w) - 12):
            if first.setdefault(tuple(w[i : i + 13]), rank) < rank:
                gone[i : i + 13] = [True] * 13
        want[doc] = [x for x, g in zip(w, gone) if not g]
    got = word_dedup.remove_repeated_words(docs).collect()
    assert len(got) == len(rows) and all(list(r.kept_words) == want[r.doc_id] for r in got)
    assert word_dedup.remove_repeated_words(empty).count() == 0


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_similar_documents_share_a_group(docs, rows, empty, n, percent):
    sets = {}
    for doc, text, _ in in_order(rows):
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
        sets[LAST if doc is None else doc] = {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    root = {d: d for d in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    got = ngram_join.similar_groups(docs, n, percent).collect()
    assert len(got) == len(rows) and len(set(root.values())) < len(root) - 15
    for r in got:
        doc = LAST if r.doc_id is None else r.doc_id
        assert (r.n_grams, r.group.doc) == (len(sets[doc]), root[doc])
    assert ngram_join.similar_groups(empty, n, percent).count() == 0


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    # Made-up texts: 1,500 near copies of one, and 80 long ones that share a
    # template but differ in too much to be near copies.
    core, template = ([f"{x}{i}" for i in range(size)] for x, size in (("c", 200), ("t", 4000)))
    texts = [" ".join([*core[: i % 200], f"own{i}", *core[i % 200 + 1 :]]) for i in range(1500)]
    texts += [" ".join([*template, *(f"u{i}x{j}" for j in range(300))]) for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    dealt, compared, largest, pairs = ngram_join._dealt, ngram_join._compared, [], []

    def deal(candidates):
        largest.append(candidates.groupBy("gram").count().agg(F.max("count")).first()[0] or 0)
        return dealt(candidates)

    def compare(texts, found, *rest):
        pairs.append(found.count())
        return compared(texts, found, *rest)

    monkeypatch.setattr(ngram_join, "_dealt", deal)
    monkeypatch.setattr(ngram_join, "_compared", compare)
    groups = {r.doc_id: r.group.doc for r in ngram_join.similar_groups(docs).collect()}
    assert groups == {i: 0 if i < 1500 else i for i in range(1580)}
    assert max(largest) < 1200 and pairs[-1] < 1000


def test_pairs_of_blocks_miss_no_link(docs, monkeypatch):
    def groups():
        return sorted((-1 if r.doc_id is None else r.doc_id, r.group) for r in ngram_join.similar_groups(docs).collect())

    whole = groups()
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 3)
    monkeypatch.setattr(ngram_join, "ENVOYS", 1)
    assert groups() == whole


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001), (7, 7)]
    random.Random(1).shuffle(links)
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000}


def test_fingerprints(spark, docs, rows):
    got = {r.doc_id: r for r in docs.select("doc_id", "text", fingerprints.sketch(F.col("text")).alias("s")).collect()}
    assert got[0].s == got[3].s and got[None].s == got[0].s
    for r in got.values():
        w = words(r.text)
        assert r.s.grams == len({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else ())
        assert len(r.s.low) + len(r.s.few) >= min(r.s.grams, 64)
    pair = spark.createDataFrame([(rows[6][1], rows[11][1] or "", rows[6][1] + " | " + (rows[11][1] or ""))], "a string, b string, joined string")
    a, b, joined = pair.select(*[fingerprints.sketch(F.col(c)).alias(c) for c in pair.columns]).first()
    assert set(a.low) | set(b.low) <= set(joined.low)


def test_containment_is_near_the_exact_share(spark):
    rng = random.Random(6)
    pairs = []
    for i in range(400):
        size = rng.choice([3, 20, 60, 150, 400, 3000])
        a = [f"w{rng.randrange(5000)}" for _ in range(size)]
        b = a[: rng.randint(0, size)] + [f"v{rng.randrange(5000)}" for _ in range(rng.choice([0, size, 10 * size]))]
        pairs.append((i, " ".join(a), " ".join(b)))
    pairs += [(400, "", None), (401, "one", " "), (402, "one", "one")]
    df = spark.createDataFrame(pairs, "i int, a string, b string")
    got = df.select("i", fingerprints.containment(*[fingerprints.sketch(F.col(c)) for c in "ab"]).alias("share")).collect()
    errors = []
    for (i, *texts), row in zip(pairs, sorted(got)):
        x, y = ({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in map(words, texts))
        exact = len(x & y) / min(len(x), len(y)) if x and y else float(x == y)
        errors.append(abs(row.share - exact))
        if max(len(x), len(y)) <= 64:
            assert errors[-1] == 0
    assert np.mean(errors) < 0.03 and np.quantile(errors, 0.95) < 0.15


def test_mix_meets_its_targets(spark, docs, rows, empty):
    got = mixing.mix(docs, mixing.in_turn).collect()
    assert len(got) == len(rows)
    taken, target, sizes = defaultdict(int), {}, defaultdict(int)
    for r in got:
        assert r["size"] == len(words(r.text)) and 0 <= r.copies <= 2 and (r["size"] or not r.copies)
        taken[r.source] += r.copies * r["size"]
        sizes[r.source] += r["size"]
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    many = spark.createDataFrame([(i, "w " * (1 + i * i % 97), f"s{i % 4}") for i in range(4000)], "doc_id long, text string, source string")
    sums = mixing.mix(many, mixing.in_turn).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 97 for r in sums.collect())
    assert mixing.mix(empty, mixing.in_turn).count() == 0
    assert mixing.shares({"a": 10, "b": 100, "c": 0}, {"a": 3, "b": 1, "c": 2}, 165, 2) == {"a": 20, "b": 145, "c": 0}


def test_packing_round_trip(docs, rows, empty):
    from tokenizers import Tokenizer

    spec = packing.read_tokenizer()
    encode = Tokenizer.from_str(spec).encode
    got = packing.pack(packing.token_pieces(docs, spec, end_id=2, capacity=64), ["doc_id", "piece"], capacity=64).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == 4 * r.length
        texts[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text, _ in rows:
        ids = np.array(encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        assert b"".join(x for _, x in sorted(set(texts[doc]))) == ids
    for places in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert ends[-1] <= 64 and [at for at, _ in sorted(places)] == ends[:-1].tolist()
    assert len(sequences) <= 1.05 * sum(r.length for r in got) / 64 + 1
    assert packing.pack(packing.token_pieces(empty, spec, 2), ["doc_id"]).count() == 0


def test_token_counts_equal_the_tokenizer(docs, rows, empty):
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = Tokenizer(models.Unigram(vocabulary, 0, False))
    model.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(r"[\x20\x09-\x0D]+"), "removed"), pre_tokenizers.Metaspace(prepend_scheme="always")])
    want = {doc: len(model.encode(text or "").ids) for doc, text, _ in rows}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, vocabulary).collect()} == want
    assert token_counts.count_tokens(empty, vocabulary).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = random.Random(3)
    vectors = {i: [rng.randint(-4, 4) for _ in range(6)] for i in range(300)} | {300: [0] * 6, 301: [1, 2]}
    rows = [*vectors.items(), (302, None), (303, [1, None, 1, 1, 1, 1]), (None, [9] * 6), (5, vectors[5])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    want = set()
    for q in range(0, 301, 20):
        score = {i: sum(a * b for a, b in zip(vectors[q], v)) for i, v in vectors.items() if i != q and len(v) == 6}
        want |= {(q, k + 1, i, score[i]) for k, i in enumerate(sorted(score, key=lambda i: (-score[i], i))[:5])}
    for block in (1000, 70, 25):
        assert sorted(map(tuple, top_k.exact_top_k(df, F.col("vec_id") % 20 == 0, block=block, query_block=4).collect())) == sorted(want)
    assert top_k.exact_top_k(df.limit(0), F.lit(True)).count() == 0


def test_archives_round_trip(spark, scratch):
    rng = random.Random(9)
    odd = ["".join(rng.choice(["\r\n", "\r", "\n", "WARC/1.1", "x", "文"]) for _ in range(rng.randint(0, 400))) for _ in range(40)]
    pages = [(i, f"http://a.example/{i}", p.encode()) for i, p in enumerate(odd)]
    pages += [(100, None, b""), (101, "http://b\r\n.example/", None), (102, "u", pages[3][2]), (103, "u", b"\xff\x00\r\n\r\n" * 50), (None, "u", pages[3][2])]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, payload binary").repartition(3), f"{scratch}/w", chunk_bytes=100)
    records = defaultdict(list)
    for r in warc.read_archives(spark, f"{scratch}/w").collect():
        records[r.record_id.split(":")[2]].append(r)
    last = {p or b"": i for i, _, p in sorted(pages, key=lambda x: -1 if x[0] is None else x[0])}
    assert len(records) == len(pages)
    for page, _, payload in pages:
        payload, chunks = payload or b"", sorted(records["" if page is None else str(page)], key=lambda r: r.chunk)
        end = chunks[-1]
        assert end.is_last and end.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if last[payload] == page:
            assert end.record_type == "response" and b"".join(bytes(r.payload) for r in chunks) == payload and end.payload_bytes == len(payload)
            assert max(len(r.payload) for r in chunks) <= 100
        else:
            assert end.record_type == "revisit" and end.refers_to.split(":")[2] == str(last[payload])


def test_quality_on_held_out_documents(spark, empty):
    rng = random.Random(2)
    good = lambda: " ".join(rng.choice(["river", "stone", "walks", "the", "over", "green", "hill."]) + str(rng.randint(0, 9)) * rng.randint(0, 1) for _ in range(80))
    bad = lambda: " ".join(rng.choice(["BUY!!", "$$$", "NOW"]) for _ in range(80))
    rows = [(i, good() if i % 3 else bad(), int(i % 3 > 0)) for i in range(900)] + [(900, None, None), (901, "", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality.score_quality(df.drop("quality"), df.select("doc_id", "quality"), ~quality.held_out())
    got = scored.join(df.select("doc_id", "quality"), "doc_id").withColumn("out", quality.held_out()).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    out = [r for r in got if r.out and r.doc_id < 900]
    assert all(r.out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert np.mean([r.predicted == r.quality for r in out]) > 0.97
    labels = df.select("doc_id", "quality")
    assert quality.score_quality(empty, labels, F.lit(True)).count() == 0
    assert {r.score for r in quality.score_quality(df, labels.limit(0), F.lit(True)).select("score").collect()} == {0.5}
