"""Duplicate removal and near-duplicate groups against brute-force versions on small texts."""

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from shopframe.llm import repeats, simhash
from shopframe.llm.components import connected_components
from shopframe.llm.substring_dedup import remove_earlier_passages
from shopframe.llm.suffix_dedup import remove_repeated_bytes


def texts(seed: int) -> list[tuple]:
    """Random words with shared passages, copies, near copies, and odd rows. Made up for the test."""
    rng = random.Random(seed)
    words = ["ab", "cde", "f", "é", "ghij", "日本"]
    some = lambda n: [rng.choice(words) + str(rng.randrange(30)) for _ in range(n)]
    passages = [some(12), some(30), some(9)]
    rows = []
    for _ in range(40):
        parts = some(rng.randrange(0, 25))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(parts) + 1)
            passage = rng.choice(passages)
            parts[at:at] = passage[rng.randrange(3) :]
        rows.append("  ".join(parts) if rng.random() < 0.2 else " ".join(parts))
    rows += rows[:4] + ["", None, " \n\t ", "x", "aaaa " * 40, "abc" * 60, rows[5] + " end", " ".join(passages[1] * 3)]
    rng.shuffle(rows)
    return [(i * 7 % 101, t, "extra") for i, t in enumerate(rows)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, key string").repartition(5)


def expected(rows, split, length, keep_first):
    places = defaultdict(list)
    tokens = {d: split((t or "").encode()) for d, t, _ in rows}
    for d in sorted(tokens):
        for i in range(len(tokens[d]) - length + 1):
            places[tuple(tokens[d][i : i + length])].append((d, i))
    gone = {d: [False] * len(t) for d, t in tokens.items()}
    for found in places.values():
        for d, i in found[1:] if keep_first else found if len(found) > 1 else ():
            gone[d][i : i + length] = [True] * length
    return {d: (tokens[d], gone[d]) for d in tokens}


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("block", [7, 1 << 18])
def test_repeated_bytes(spark, monkeypatch, seed, block):
    monkeypatch.setattr(repeats, "BLOCK", block)
    rows = texts(seed)
    found = {r["doc_id"]: r for r in remove_repeated_bytes(frame(spark, rows), length=21).collect()}
    for d, (tokens, gone) in expected(rows, list, 21, False).items():
        assert bytes(found[d]["kept"]) == bytes(t for t, g in zip(tokens, gone) if not g)
        assert found[d]["n_bytes"] == len(tokens)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        assert len(found[d]["removed"]) == runs
    assert len(found) == len(rows)


@pytest.mark.parametrize("seed", range(3))
def test_earlier_passages(spark, seed):
    rows = texts(seed)
    found = {r["doc_id"]: r for r in remove_earlier_passages(frame(spark, rows), length=6).collect()}
    for d, (tokens, gone) in expected(rows, bytes.split, 6, True).items():
        assert found[d]["kept"].encode() == b" ".join(t for t, g in zip(tokens, gone) if not g)
        assert (found[d]["n_words"], found[d]["n_removed"]) == (len(tokens), sum(gone))


def test_texts_that_share_an_id(spark):
    """Every text gets one of three ids; the expected result comes from ids in the order that the operator states."""
    rows = [(i % 3, t, "extra") for i, (_, t, _) in enumerate(sorted(texts(4), key=repr))]
    marked = [tuple(r) for r in frame(spark, rows).selectExpr("doc_id", "xxhash64(text) mark", "text").distinct().collect()]
    own = [(n, t, i) for n, (i, _, t) in enumerate(sorted(marked, key=lambda r: r[:2]))]
    ids = {n: i for n, _, i in own}
    found = {(r["doc_id"], r["kept"], r["n_words"]) for r in remove_earlier_passages(frame(spark, rows), length=6).collect()}
    assert found == {(ids[d], b" ".join(t for t, g in zip(tokens, gone) if not g).decode(), len(tokens))
                     for d, (tokens, gone) in expected(own, bytes.split, 6, True).items()}
    cut = remove_repeated_bytes(frame(spark, rows), length=21).collect()
    assert len(cut) == len(rows)
    numbered = [(n, t, "") for n, (_, t, _) in enumerate(rows)]
    assert sorted((r["doc_id"], bytes(r["kept"])) for r in cut) == sorted(
        (rows[d][0], bytes(t for t, g in zip(tokens, gone) if not g)) for d, (tokens, gone) in expected(numbered, list, 21, False).items())


def test_empty_table(spark):
    assert remove_repeated_bytes(frame(spark, [])).count() == 0
    assert remove_earlier_passages(frame(spark, [])).count() == 0
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, near):
    of = {n: n for n in nodes}
    for _ in nodes:
        for a, b in near:
            of[a] = of[b] = min(of[a], of[b])
    return of


def test_near_duplicates(spark):
    rows = texts(1)
    found = {r["doc_id"]: r for r in simhash.near_duplicates(frame(spark, rows)).collect()}
    marks = {d: plain_fingerprint(t) for d, t, _ in rows}
    near = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 4]
    assert {d: r["fingerprint"] % 2**64 for d, r in found.items()} == marks
    assert {d: r["component_id"] for d, r in found.items()} == groups(marks, near)


@pytest.mark.parametrize("distance", [1, 4])
def test_trie_join_links_like_all_pairs(spark, distance):
    """Fingerprints around a few centres, so that chains of near ones arise."""
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(6)]
    marks = set()
    for _ in range(300):
        mark = rng.choice(centres)
        for _ in range(rng.randrange(7)):
            mark ^= 1 << rng.randrange(64)
        marks.add(mark)
    marks = sorted(marks)
    signed = [(i, m - 2**64 if m >> 63 else m) for i, m in enumerate(marks)]
    links = simhash.near_links(spark.createDataFrame(signed, "leader bigint, fingerprint bigint"), distance)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    near = [(a, b) for a in range(len(marks)) for b in range(a) if (marks[a] ^ marks[b]).bit_count() <= distance]
    assert {i: found.get(i, i) for i in range(len(marks))} == groups(range(len(marks)), near)


def test_large_frontiers_are_split(monkeypatch):
    monkeypatch.setattr(simhash, "FRONTIER", 8)
    marks = np.unique(np.random.default_rng(3).integers(0, 2**9, 120)).astype(np.uint64)
    label = simhash.join_tries(marks, np.array([0, len(marks)]), 1)
    near = [(a, b) for a in range(len(marks)) for b in range(a) if int(marks[a] ^ marks[b]).bit_count() <= 1]
    assert dict(enumerate(label.tolist())) == groups(range(len(marks)), near)
