"""Quality scores, resampling and the comparison of sources on small texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopframe.llm import divergence, quality, resampling

ODD = [None, "", " \n\t ", "x", "12 34 !!", "É É 日本 İ"]


def tables(spark, seed: int):
    rng = random.Random(seed)
    words = ["The", "cat", "sat", "on", "mats", "été", "日本", "b2b", "7", "rare", "odd"]
    rows = []
    for i in range(150):
        common = words[: rng.choice([4, 8, 11])]
        rows.append((i * 5 % 151, " ".join(rng.choice(common) for _ in range(rng.randrange(60))), rng.choice(["en", "fr", None]),
                     rng.choice(["a", "b", "c", "é", None]), "own"))
    rows += [(1000 + i, t, "de" if i % 2 else "en", f"only{i}", None) for i, t in enumerate(ODD)]
    rows += [(2000, "the cat " * 20_000, "en", "a", None)]
    return rows, spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, score string").repartition(4)


def test_resampling(spark):
    """Against a plain version with the same hashes."""
    rows, docs = tables(spark, 1)
    goal = ["The cat sat on the mats, été!", None, "rare odd rare"]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for longest in (1, 2):
        features = lambda t: [" ".join(w[i : i + n]) for w in [split(t)] for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
        bucket = lambda f: zlib.crc32(f.encode()) % 50
        own, target = (Counter(bucket(f) for t in texts for f in features(t)) for texts in ([r[1] for r in rows], goal))
        gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (own.total() + 50) / ((own[b] + 1) * (target.total() + 50))))
        expected = {}
        for doc_id, text, *_ in rows:
            chance = (int(hashlib.sha256(f"9:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
            weight = sum(gain(bucket(f)) for f in features(text))
            expected[doc_id] = [len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None]
        able = sorted((-expected[r[0]][2], r[0]) for r in rows if len(split(r[1])) >= 20)
        for rank, (_, doc_id) in enumerate(able[: len(able) * 30 // 100], 1):
            expected[doc_id][3] = rank
        found = resampling.resample(docs, spark.createDataFrame([(t,) for t in goal], "text string"), percent=30, longest=longest,
                                    buckets=50, seed=9).collect()
        assert {r["doc_id"]: list(r[1:]) for r in found} == expected


def test_draw_with_ties_and_odd_rows(spark):
    rows = [(None, "a " * 30)] * 3 + [(1, "a " * 30)] * 10 + [(2, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for percent, drawn in ((10, 1), (50, 6), (100, 13), (0, 0)):
        ranks = [r["rank"] for r in resampling.resample(docs, docs, percent=percent).collect()]
        assert len(ranks) == 14 and sorted(r for r in ranks if r) == list(range(1, drawn + 1))
    assert resampling.resample(docs.limit(0), docs).count() == 0


def test_cutoff_is_exact_for_coarse_sketches(spark):
    """Most scores are equal, so that the first range around the cutoff may miss it."""
    rng = random.Random(3)
    rows = [(i, rng.choice([5, 5, 5, 7, rng.randrange(100)])) for i in range(3000)]
    table = spark.createDataFrame(rows, "id bigint, score bigint").cache()
    best = sorted(rows, key=lambda r: (-r[1], r[0]))
    for want in (1, 299, 1500, 2999, 3000):
        found = resampling.cutoff(table, "score", [F.desc("score"), F.asc("id")], want, accuracy=20)
        assert (found["id"], found["score"]) == best[want - 1]


@pytest.mark.parametrize("held", [1, 400_000])
def test_sources_like_a_plain_version(spark, monkeypatch, held):
    monkeypatch.setattr(divergence, "HELD", held)
    rows, docs = tables(spark, 2)
    counts, having, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        having[lang or ""].update(set(terms))
        sources[lang or ""].add(source or "")
    expected = set()
    for lang, names in sources.items():
        kept = [t for t, n in having[lang].items() if n >= 10]
        whole = sum((counts[lang, s] for s in names), Counter())
        share = lambda c, t: 1 + 10**9 * (c[t] + 2) // (sum(c[x] for x in kept) + 2 * len(kept))
        differ = lambda p, q: (p - q) ** 2 // (p + q)
        for s in names:
            own = counts[lang, s]
            pair = [(sum(differ(share(own, t), share(counts[lang, o], t)) for t in kept), o) for o in names if o != s]
            term = [(differ(share(own, t), share(whole, t)), t) for t in kept if own[t] and share(own, t) > share(whole, t)]
            for part, found, most in (("pair", pair, None), ("term", term, 3)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                expected |= {(lang, s, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)}
    assert {tuple(r) for r in divergence.audit_sources(docs, top=3).collect()} == expected
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_shared_quadrants():
    """Every cell that one of two sources has is met once, whatever the shape; long frontiers are split."""
    rng = np.random.default_rng(0)
    for rows, columns in ((1, 5), (2, 1), (5, 40), (9, 100)):
        held = rng.random((rows, columns)) < 0.2
        found = sorted(cell for part in divergence.joint_cells(held) for cell in zip(*(x.tolist() for x in part)))
        assert found == [(a, b, c) for a in range(rows) for b in range(a + 1, rows) for c in range(columns) if held[a, c] or held[b, c]]


def test_shares_stay_exact_for_large_counts():
    for count, total in ((0, 7), (5, 7), (3 * 10**12, 8 * 10**13), (8 * 10**13 - 2, 8 * 10**13)):
        assert divergence.shares(np.int64(count), total) == 1 + 10**9 * (count + 2) // total


def test_quality(spark):
    """Sentences against shouting, menus and repeats; a pair of features that only matter together."""
    rng = random.Random(0)
    words = ["stone", "river", "over", "and", "the", "light", "under", "runs"]
    some = lambda n: [rng.choice(words) + rng.choice(["", "s", "ed"]) for _ in range(n)]
    good = lambda: ". ".join(" ".join(some(9)).capitalize() for _ in range(rng.randrange(1, 20))) + "."
    bad = [lambda: " | ".join(some(60)), lambda: "!! ".join(some(60)).upper(), lambda: " ".join(some(1) * 80)]
    rows = [(i, good() if i % 3 else rng.choice(bad)(), int(i % 3 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    labels = table.select("doc_id", "quality").union(spark.createDataFrame([(1, None), (9999, 1)], "doc_id bigint, quality int"))
    model = quality.train(table, labels, "doc_id", "text", "quality", F.col("doc_id") < 300)
    found = {r["doc_id"]: r["score"] for r in quality.score(table, model).collect()}
    assert all((found[i] >= 0.5) == bool(label) for i, _, label in rows)
    odd = spark.createDataFrame([(t, "own") for t in [*ODD, "w " * 50_000]], "text string, score string")
    assert all(0 <= r["score"] <= 1 for r in quality.score(odd, model).collect())
    assert {r["score"] for r in quality.score(odd, quality.train(table, labels.limit(0), "doc_id", "text", "quality", F.lit(True))).collect()} == {0.5}
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.5)).astype(float)
    assert ((quality.QualityModel.fit(x[:3000], y[:3000], pairs=1).score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
