import math
import random
import re

import numpy as np

from procurelens.llm import ranked_search
from procurelens.llm.ball_tree import BallTree, Best

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, top):
    """Scores every document for every item."""
    counted = [(doc_id, terms_of(text)) for doc_id, text in docs]
    counted = [(doc_id, terms) for doc_id, terms in counted if terms]
    documents, words = len(counted), sum(len(terms) for _, terms in counted)
    found = []
    for item_id, text in items:
        weight = {}
        for term in set(terms_of(text)):
            weight[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(term in terms for _, terms in counted) + 1)))
        scored = []
        for doc_id, terms in counted:
            length = 100 - 50 + 50 * len(terms) * documents // words
            score = sum(w * (10**9 * terms.count(t) // (1000 * terms.count(t) + 20 * length)) for t, w in weight.items() if t in terms)
            if score > 0:
                scored.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return found


def test_rankings_equal_a_plain_search(spark):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("", "1", "É", "zz")]
    text = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n)).title()
    docs = [(i, text(rng.randint(0, 60))) for i in range(700)]
    docs += [(1000 + i, docs[i % 7][1]) for i in range(300)]  # copies: equal scores go by id
    items = [(i, text(rng.randint(1, 12))) for i in range(15)] + [(99, "unheardof")]
    expected = sorted(plain_ranking(docs, items, 20))
    tables = spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id int, text string")
    assert sorted(map(tuple, ranked_search.search(*tables, top=20).collect())) == expected
    assert sorted(map(tuple, ranked_search.search(*tables, top=20, max_broadcast_terms=40).collect())) == expected


def test_tree_skips_leaves_and_misses_nothing():
    rng = np.random.default_rng(1)
    topics = rng.integers(0, 16, 4000)
    rows = [np.concatenate((topic * 30 + np.sort(rng.permutation(30)[:20]), 600 + np.sort(rng.permutation(20)[:2]))) for topic in topics]
    owners, terms = np.repeat(np.arange(4000), list(map(len, rows))), np.concatenate(rows)
    values, weights = rng.integers(1, 10**6, len(terms)), rng.integers(0, 9000, 620)
    tree = BallTree(np.arange(4000), owners, terms, values, np.sqrt(np.maximum(weights, 1)))
    read = 0
    for topic in range(16):
        asked = np.unique(topic * 30 + rng.integers(0, 30, 12))
        wanted = np.zeros(620, dtype=np.int64)
        wanted[asked] = weights[asked]
        best = Best(10)
        read += tree.search(asked, wanted, best)
        scores = np.bincount(owners, wanted[terms] * values, 4000).astype(np.int64)
        order = np.lexsort((np.arange(4000), -scores))[:10]
        assert best.ids.tolist() == order.tolist() and best.scores.tolist() == scores[order].tolist()
    assert read < 16 * tree.leaves / 2


def test_odd_rows(spark):
    docs = [(7, "Oak tree", 1), (7, "Oak tree", 1), (None, "oak, tree!", 1), (3, None, 1), (4, "", 1), (5, "?!", 1), (6, "stone " * 200_000 + "oak", 1)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, score int")
    items = spark.createDataFrame([("a", "OAK tree", 0), ("a", "OAK tree", 0), (None, "stone", 0), ("b", None, 0), ("c", " ", 0)], "item_id string, text string, rank int")
    found = sorted(((r["item_id"] or "", r["rank"], r["doc_id"]) for r in ranked_search.search(docs, items).collect()))
    assert found == [("", 1, 6), ("a", 1, 7), ("a", 2, 7), ("a", 3, None), ("a", 4, 6)]
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
