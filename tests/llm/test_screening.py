"""Language, toxicity, secret, benchmark, token, URL and neighbour operators on small rows made up for the tests."""

import itertools
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from shopframe.llm import byte_bpe, decontaminate, language_id, nearest, queries, secrets, toxicity, url_reputation

ODD = [None, "", "  \n", "12 34", "x", "w " * 20000]


def docs(spark, texts, **more):
    rows = [(i, t, "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string").repartition(3)


def test_languages_on_held_out_documents(spark, data_root):
    found = queries.document_languages(spark, os.path.join(data_root, "sf0.01"))
    told = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    share = found.join(told.where("lang is not null"), "doc_id").where("held_out").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("rejected").cast("int"))).first()
    assert share[0] > 0.97 and share[1] < 0.01


def test_language_models(spark):
    """Probabilities sum to one over the alphabet; odd rows are undecided; a row that fits no language is rejected."""
    rng = random.Random(0)
    say = lambda parts: "".join(rng.choice(parts) for _ in range(200))
    rows = [(i, say(["ab", "ba ", "ca"]) if i % 2 else say(["xy", "zy ", "yz"]), "one" if i % 2 else "two") for i in range(60)]
    table = spark.createDataFrame(rows, "id bigint, text string, lang string")
    models = language_id.train(table, "id", "text", "lang", F.lit(True))
    texts = [say(["ab", "ba ", "ca"]), say(["xy", "zy ", "yz"]).upper() + "!", "жщю " * 100, *ODD[:4]]
    found = [r for r in language_id.identify(docs(spark, texts), models).orderBy("doc_id").collect()]
    assert [r["lang_pred"] for r in found[:2]] == ["one", "two"]
    assert found[2]["rejected"] and not found[0]["rejected"]
    assert [(r["lang_pred"], r["score"]) for r in found[3:]] == [("und", 0.0)] * 4
    grams = language_id.grams(language_id.characters("ab ba"))
    model = language_id.KneserNey(*np.unique(grams, return_counts=True))
    context = np.uint64(int(grams[2]) >> 16 << 16)
    total = model.probability(context + np.arange(1, 0x10000, dtype=np.uint64)).sum()
    assert total == pytest.approx(1, abs=1e-6)


def test_garbled_texts_among_the_labelled_ones(spark):
    """A few texts of random letters, made up for the test, are rejected although they are labelled and learned from;
    the few texts of a rare language are kept."""
    rng = random.Random(4)
    say = lambda parts: "".join(rng.choice(parts) for _ in range(300))
    words = {"one": ["the ", "river ", "runs ", "over ", "stones "], "two": ["der ", "fluss ", "ueber ", "steine ", "geht "]}
    rows = [(i, say(words[lang]), lang) for i in range(400) for lang in [("one", "two")[i % 2]]]
    rows += [(1000 + i, say("abcdefghijklmnopqrstuvwxyz "), ("one", "two")[i % 2]) for i in range(6)]
    rows += [(2000 + i, say(["река ", "течёт ", "по ", "камням "]), "rare") for i in range(6)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, table, "").select("doc_id").collect()}
    assert kept == {i for i, _, _ in rows if not 1000 <= i < 2000}


def test_marginals_equal_sums_over_all_taggings():
    tagger = toxicity.ToxicTagger(bias=-1.0, steps=np.array([[2.0, 0.3], [0.5, 1.5]]))
    weights = np.random.default_rng(0).normal(size=11)
    first = np.zeros(11, bool)
    first[[0, 4, 5]] = True
    expected = []
    for a, b in ((0, 4), (4, 5), (5, 11)):
        sums, total = np.zeros(b - a), 0
        for tags in itertools.product((0, 1), repeat=b - a):
            weight = np.exp(sum(weights[a + i] - 1 for i, t in enumerate(tags) if t))
            weight *= np.prod([tagger.steps[s, t] for s, t in zip(tags, tags[1:])])
            sums, total = sums + weight * np.array(tags), total + weight
        expected += list(sums / total)
    assert np.allclose(tagger.marginals(weights, first)[0], expected)


def test_toxicity(spark):
    rng = random.Random(1)
    words = ["river", "stone", "cloud", "green", "walk"]
    rows = []
    for i in range(120):
        text = [rng.choice(words) for _ in range(30)]
        if i % 3 == 0:
            text[rng.randrange(30)] = "block" + rng.choice(["head", "ish", "y", "s", "out", "er"])
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    tagger = toxicity.train(table, table, "doc_id", "text", "toxic", F.lit(True))
    found = toxicity.score(docs(spark, ["You Blockheads!", "green stone", *ODD]), tagger).orderBy("doc_id").collect()
    assert [r["score"] >= 0.5 for r in found] == [True] + [False] * 7
    assert [(s["start"], s["end"]) for s in found[0]["spans"]] == [(4, 14)]
    untaught = toxicity.train(table.limit(0), table.limit(0), "doc_id", "text", "toxic", F.lit(True))
    assert toxicity.score(docs(spark, ["blockhead"]), untaught).first()["score"] < 0.5


def test_secrets(spark):
    """None of these values is a real credential."""
    key, digest = "AKIA" + "ABCD2345EFGH6789", "0123456789abcdef01234567"
    text = f'é password: "hunter22" token=abc {key} {digest} {"word" * 8} q8Zt3nVx0PfK7mWb2RyL5sHd9JcU4eGa'
    found = secrets.find_secrets(docs(spark, [text, *ODD])).orderBy("doc_id").collect()
    parts = [(s["kind"], text[s["start"] : s["end"]]) for s in found[0]["secrets"]]
    assert [p for p in parts if p[0] != "random"] == [("assign", 'password: "hunter22'), ("access", key), ("hex", digest)]
    assert ("random", text.split()[-1]) in parts and ("random", "word" * 8) not in parts
    assert all(r["secrets"] == [] for r in found[1:])
    masked = [r["text"] for r in secrets.mask_secrets(docs(spark, [text, *ODD])).orderBy("doc_id").collect()]
    assert key not in masked[0] and "token=abc" in masked[0] and masked[1:] == ODD


@pytest.mark.parametrize("text, secret", [
    ("export AWS_SECRET_ACCESS_KEY={}\n", "q8Zt3nVx0PfK7mWb2RyL5sHd9JcU4eGa6TiN1oXw"),
    ("DB_PASS={}", "q8Zt3nVx0PfK7mWb2RyL5sHd9JcU4eGa=="),
    ("see https://x.example.com/f?sig={}&page=2", "q8Zt3nVx0PfK7mWb2RyL5sHd9JcU4eGa"),
    ("see https://x.example.com/my-files/a_b/{}", "q8Zt3nVx0Pf-7mWb2RyL5sHd9_cU4eGa"),
    ("live_key-{}", "q8Zt3nVx0Pf/7mWb2RyL5sHd9+cU4eGa"),
])
def test_secrets_joined_to_names_and_paths(text, secret):
    """None of these values is a real credential."""
    start = text.index("{}")
    found = secrets.secrets_in(text.format(secret), 0.001)
    assert [kind for _, kind, _ in found] == ["random"]
    assert found[0][0] <= start and found[0][2] == start + len(secret)
    assert secrets.secrets_in(text.format("the_usual-place/of_long-names"), 0.001) == []


def test_tokens_equal_tiktoken(spark):
    ranks = queries.vocabulary(spark)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(ranks)},
                              special_tokens={})
    texts = ["It's 42 o'clock,  naïve 日本 😀\r\n\n x", "<|endoftext|>", *ODD]
    coded = byte_bpe.decode(byte_bpe.encode(docs(spark, texts), ranks), ranks).orderBy("doc_id").collect()
    for text, row in zip(texts, coded):
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == plain.encode_ordinary(text or "")
        assert row["decoded"] == (text or "").encode()


def test_benchmark_passages(spark):
    items = spark.createDataFrame([(1, "One two, three four five"), (2, "SIX seven"), (3, None), (4, "!"), (5, "six-seven")],
                                  "item_id int, text string")
    texts = ["ä two THREE  four; x six seven", "one two x three four", "sixseven", *ODD]
    found = decontaminate.find_benchmark_passages(docs(spark, texts), items, window=3).orderBy("doc_id").collect()
    assert [(r["n_hit"], r["items"]) for r in found[:3]] == [(5, [1, 2, 5]), (0, []), (0, [])]
    assert [texts[0][s["start"] : s["end"]] for s in found[0]["spans"]] == ["two THREE  four", "six seven"]
    assert [r["n_words"] for r in found[3:]] == [0, 0, 0, 2, 1, 20000]
    assert decontaminate.find_benchmark_passages(docs(spark, texts), items.limit(0)).where("n_hit > 0").count() == 0


def test_url_verdicts(spark):
    urls = ["HTTP://A.Net/x?y", "http://w.example.net/en/1#t", "https://example.com/de/", "http://b.com", "no scheme", None,
            "http://notnet/", "http://bad.io/1", "http://bad.io/2", "http://new.io/"]
    pages = spark.createDataFrame([(i, u, int("bad" in (u or ""))) for i, u in enumerate(urls)] + [
        (100 + i, "http://bad.io/more", 1) for i in range(50)], "page_id bigint, url string, bad int")
    found = url_reputation.judge_urls(pages, queries.URL_RULES, bad="bad").orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"]) for r in found[:7]] == [
        ("a.net", "/x", "net/"), ("w.example.net", "/en/1", "example.net/en/"), ("example.com", "/de/", "example.com/de/"),
        ("b.com", "", None), ("", "", None), ("", "", None), ("notnet", "/", None)]
    assert [r["verdict"] for r in found[:9]] == ["block", "allow", "block", *["allow"] * 4, "block", "block"]
    assert url_reputation.judge_urls(pages.limit(0), queries.URL_RULES).count() == 0


def test_hosts_of_spam_pages_are_blocked(spark, tmp_path):
    """Pages made up for the test: one host sells bets, one mentions them once, one only links to them."""
    html = {"w.spam.co.uk": "<p>Free BETS today", "m.good.co.uk": "<p>alphabets</p>", "linked.com": '<a href="http://casino.com">here</a>'}
    rows = [(i, f"http://{host}/{i}", text) for i, (host, text) in enumerate(list(html.items()) * 30)]
    rows += [(900, "http://m.good.co.uk/x", "<p>the casino burned down"), (901, "http://w.spam.co.uk/new", None), (902, None, "pills"),
             (903, "http://w.spam.net/", "bets")]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = queries.page_verdicts(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r["verdict"] == ("block" if r["host"] in ("w.spam.co.uk", "w.spam.net") else "allow"), r


def test_registered_domains(spark):
    hosts = {"a.b.co.uk": ("b.co.uk", "co.uk"), "myco.uk": ("myco.uk", "uk"), "x.y.example.com": ("example.com", "com"), "co.uk": ("co.uk", "co.uk"),
             "localhost": ("localhost", "localhost"), "": ("", ""), "b.com.au": ("b.com.au", "com.au")}
    found = spark.createDataFrame([(h,) for h in hosts], "h string").select(
        "h", url_reputation.registered_domain(F.col("h")), url_reputation.public_suffix(F.col("h"))).collect()
    assert {h: (d, s) for h, d, s in found} == hosts


def test_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 8)).round(2)
    vectors[100:160] = vectors[7]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 8), (2003, [float("nan")] + [1.0] * 7), (2004, [None] + [1.0] * 7)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = nearest.nearest(table, table.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect()
    lists = {q: list(part) for q, part in itertools.groupby(found, lambda r: r["query_id"])}
    assert sorted(lists) == list(range(0, 900, 20))
    hits = 0
    for q, part in lists.items():
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(900) if i != q), key=lambda i: (-scores[i].round(9), i))[:10]
        hits += len({r["vec_id"] for r in part} & set(best))
        assert [r["rank"] for r in part] == list(range(1, 11)) and q not in {r["vec_id"] for r in part}
        assert all(r["score"] == pytest.approx(scores[r["vec_id"]]) for r in part)
    assert hits >= 0.9 * 10 * len(lists)
    assert nearest.nearest(table.limit(0), table).count() == 0


def test_neighbours_in_a_tree_of_two_parts(spark):
    """A sample too small for all leaves is completed leaf by leaf; a short vector counts as if zeros followed."""
    vectors = np.random.default_rng(6).normal(size=(2500, 4))
    vectors[3, 2:] = 0
    rows = [(i, v.tolist() if i != 3 else v[:2].tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest.nearest(table, table.where("vec_id % 50 = 3"), k=5, sample=200).collect()
    hits = 0
    for q in range(3, 2500, 50):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:5].tolist()) & {r["vec_id"] for r in found if r["query_id"] == q})
    assert len(found) == 250 and hits >= 0.9 * 250


def test_benchmarks_of_several_parts(spark, monkeypatch):
    """What is found doesn't depend on how many automata the patterns fill."""
    rng = random.Random(8)
    some = lambda n: " ".join(rng.choice(["Ab", "é", "c", "d1", "ef"]) for _ in range(n))
    items = spark.createDataFrame([(i, some(rng.randrange(1, 9))) for i in range(12)] + [(20, None)], "item_id int, text string")
    texts = docs(spark, [*(some(40) for _ in range(20)), *ODD])
    whole = decontaminate.find_benchmark_passages(texts, items, window=4).orderBy("doc_id").collect()
    monkeypatch.setattr(decontaminate, "MOST_BYTES", 120)
    assert len(list(decontaminate._patterns(items, "item_id", "text", 4))) > 2
    assert decontaminate.find_benchmark_passages(texts, items, window=4).orderBy("doc_id").collect() == whole
    assert any(r["n_hit"] for r in whole)


def test_texts_that_share_an_id_are_not_lost(spark):
    rows = [(3, "b b b b"), (5, "b b b b"), (5, "some other text of its own"), (3, "b b b b"), (7, "b b b b"), (None, "x")]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted(tuple(r) for r in kept.collect() if r["doc_id"]) == [(3, "b b b b"), (5, "b b b b"), (5, "some other text of its own")]


def test_pipeline_stages_keep_the_columns(spark, data_root):
    folder = os.path.join(data_root, "odd")
    table = spark.read.parquet(f"{folder}/documents.parquet").withColumn("n_hit", F.lit("own"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, table, folder)
        assert kept.columns == table.columns or set(kept.columns) == set(table.columns), name
        assert kept.where("n_hit = 'own'").count() > 0.5 * table.count(), name
        assert stage(spark, table.limit(0), folder).count() == 0
