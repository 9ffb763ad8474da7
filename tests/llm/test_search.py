"""Lexical and vector search and conversation repair against plain versions.

All texts, vectors and conversations are made up for the tests, odd rows included.
"""

from __future__ import annotations

import functools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from vitalwash.llm.conversations import Repair, conversation_reports, repaired_turns
from vitalwash.llm.lexical import ranked_documents
from vitalwash.llm.neighbours import VantageTree, nearest_vectors

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TO_LOWER = {c: c + 32 for c in range(65, 91)}


def plain_ranking(items, docs, k):
    found = {i: Counter(TERM.findall((t or "").translate(TO_LOWER))) for i, (_, t) in enumerate(docs)}
    n_docs, length = sum(map(bool, found.values())), sum(sum(c.values()) for c in found.values())
    having = Counter(t for c in found.values() for t in c)
    wanted: dict = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(TERM.findall((text or "").translate(TO_LOWER)))
    out = set()
    for item, some in wanted.items():
        scores = []
        for i, counts in found.items():
            if docs[i][0] is not None and counts:
                m = 50 + 50 * sum(counts.values()) * n_docs // length
                score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1)))
                            * (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t in some if t in counts)
                if score:
                    scores.append((-score, docs[i][0]))
        out |= {(item, r + 1, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("block", [256, 2])
def test_ranking_equals_plain_version(spark, block):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["Élan", "ÉLAN", "x1", "漢字"]

    def text(n):
        return " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))

    docs = [(i, text(rng.randint(1, 60))) for i in range(700)] + [(1000 + i, "w50 w51 common") for i in range(60)]
    docs += [(2000, None), (2001, ""), (2002, "...!"), (None, "w3 w4 w59"), (2003, "w5-W6_w7 w8 " * 3000), (7, "w59 w58")]
    items = [(i, text(12)) for i in range(6)] + [(6, "w50 w51"), (7, None), (None, "w59"), (8, "absent"), (6, "w52")]
    found = ranked_documents(spark.createDataFrame([(*i, "rank") for i in items], "item_id long, text string, `rank` string"),
                             spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int"),
                             k=5, block=block).collect()
    assert {tuple(r) for r in found} == plain_ranking(items, docs, 5) and len(found) == len({tuple(r)[:2] for r in found})


def test_ranking_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_documents(items.limit(0), docs).collect() == []
    assert ranked_documents(items, docs.limit(0)).collect() == []


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + 0.3 * rng.normal(size=16)).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[50][1]) for i in range(40)]  # equal vectors tie
    inf, nan = float("inf"), float("nan")
    return rows + [(3000, None), (3050, [0.0] * 16), (3100, [nan] * 16), (3150, [inf] * 16), (3200, []), (None, [1.0] * 16),
                   (3250, [1.0, 2.0]), (3300, [1e-200] * 16), (3350, [None] * 16)]


def plain_neighbours(vectors, k):
    good = [(i, np.pad(np.array(v, float), (0, 16 - len(v)))) for i, v in vectors
            if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    ids = np.array([i for i, _ in good])
    x = np.stack([v / np.abs(v).max() for _, v in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    out = {}
    for at in np.flatnonzero(ids % 50 == 0):
        cosine = np.round(x @ x[at], 12)
        order = np.lexsort((ids, -cosine))
        out[ids[at]] = [(ids[j], cosine[j]) for j in order if j != at][:k]
    return out


def test_neighbours_are_exact_without_relaxing(spark, vectors):
    rows = spark.createDataFrame([(*v, 0.5) for v in vectors], "vec_id long, embedding array<double>, score double")
    found: dict = {}
    for r in nearest_vectors(rows, rows.where("vec_id % 50 = 0"), shard=400, block=20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
    want = plain_neighbours(vectors, 5)
    assert found.keys() == want.keys()
    for query, near in want.items():
        assert [i for i, _ in found[query]] == [i for i, _ in near]
        assert np.allclose([s for _, s in found[query]], [s for _, s in near], atol=1e-11)
    assert nearest_vectors(rows, rows.limit(0)).collect() == [] == nearest_vectors(rows.limit(0), rows).collect()


def test_relaxed_search_finds_nine_tenths(spark, vectors):
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_vectors(rows, rows.where("vec_id % 50 = 0"), relax=1.3).collect()}
    want = {(q, i) for q, near in plain_neighbours(vectors, 5).items() for i, _ in near}
    assert len(found & want) >= 0.9 * len(want)


def test_tree_bounds_hold():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 8))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    tree = VantageTree(x, leaf=20)
    bounds = tree.bounds(x[:50], x)
    assert sorted(tree.order) == list(range(500))
    for i, leaf in enumerate(tree.leaves):
        nearest = np.linalg.norm(x[:50, None] - x[tree.order[leaf]][None], axis=2).min(1)
        assert (bounds[:, i] <= nearest + 1e-7).all()
    assert (bounds > 0.1).any()


def plain_repair(rows):
    """The cheapest repair of (role, text, fault) rows by trying every edit."""
    @functools.cache
    def go(i, last, inserted):
        role = "assistant" if last == "u" else "user"
        out = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        if inserted < 3:
            cost, letters, lines = go(i, role[0], inserted + 1)
            out.append((cost + 2, "I" + letters, (role + ":", *lines)))
        if i < len(rows):
            old, text, fault = rows[i]
            cut = int(fault == "truncated")
            cost, letters, lines = go(i + 1, last, 0)
            out.append((cost + 3, "D" + letters, lines))
            if fault not in ("blank", "duplicate"):
                cost, letters, lines = go(i + 1, role[0], 0)
                out.append((cost + 2 + cut, "R" + letters, (f"{role}:{text}", *lines)))
                if (old or " ")[0] == role[0] or (old or " ")[0] == "s" and last == "":
                    cost, letters, lines = go(i + 1, old[0], 0)
                    out.append((cost + cut, "K" + letters, (f"{old}:{text}", *lines)))
        return min(out, default=(10**9, "", ()))
    return go(0, "", 0)


def test_repairs_are_the_cheapest():
    rng = random.Random(6)
    for _ in range(1500):
        rows = [(rng.choice(["user", "assistant", "user", "assistant", "system", "", None]), "x",
                 rng.choice([None] * 5 + ["truncated", "blank", "duplicate"])) for _ in range(rng.randint(0, 12))]
        repair = Repair()
        edits = [e for i, row in enumerate(rows) for e in repair.add(i, *row)] + repair.end()
        lines = tuple(f"{e.role}:{e.text}" for e in edits if e.letter != "D")
        assert (sum(e.cost for e in edits), "".join(e.letter for e in edits), lines) == plain_repair(tuple(rows))


def test_long_conversations_hold_few_steps():
    rng, repair, final = random.Random(8), Repair(), 0
    for i in range(20_000):
        final += sum(e.letter != "I" for e in repair.add(i, rng.choice(["user", "assistant"]), "x", None))
        assert i + 1 - final < 50


def test_reports_of_odd_conversations(spark):
    rows = spark.createDataFrame([
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello!\n"),
        (2, None, "user", "Hi."), (2, 5, "user", "Hi."), (2, 5, "user", " \t"), (2, 9, "assistant", "and so"),
        (3, None, None, None), (None, 1, "user", "Why?")], "conv_id long, turn int, role string, text string")
    clashing = rows.selectExpr("*", "1 AS copy", "2 AS fault", "3 AS place", "4 AS cost")
    found = {r.conv_id: tuple(r)[1:8] for r in conversation_reports(clashing).collect()}
    assert found == {1: (1, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 1, 2, 7, "KDDK"), 3: (0, 1, 0, 0, 0, 3, "D"),
                     None: (0, 0, 0, 0, 0, 2, "KI")}
    turns = [(r.place, r.edit, r.role, r.text) for r in repaired_turns(clashing).where("conv_id IS NULL").collect()]
    assert turns == [(0, "K", "user", "Why?"), (1, "I", "assistant", "")]
    assert conversation_reports(rows.limit(0)).collect() == []
