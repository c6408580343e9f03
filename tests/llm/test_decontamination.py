import random
import re

import pytest

from procurelens.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_hits(text, items, size):
    words, hit, found = plain_words(text), set(), set()
    for item, passage in items:
        known = plain_words(passage)
        length = min(size, len(known))
        for i in range(len(known) - length + 1) if known else ():
            for j in range(len(words) - length + 1):
                if words[j : j + length] == known[i : i + length]:
                    hit.update(range(j, j + length))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("most", [1000, 7])
def test_passages_match_a_plain_search(spark, most):
    rng = random.Random(3)
    vocabulary = ["alpha", "Beta", "gamma", "É", "ß9", "x"]
    say = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", "\n", "-"]) for _ in range(n))
    items = [(i, say(rng.randint(1, 9))) for i in range(12) if i != 4] + [(4, None), (11, "  ,"), (None, say(5)), (2, "x beta")]
    docs = [(i, say(rng.randint(0, 60)), "en") for i in range(40)] + [(40, None, None), (40, "?!", None), (None, "X, beta", None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string, runs string")
    found = dc.contamination(dc.find_passages(table, benchmark, size=4, max_broadcast_windows=most))
    got = sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], [i for i in r["items"] if i]) for r in found.collect())
    named = [(i, t) for i, t in items if i is not None]
    anonymous = [(i, t) for i, t in items if i is None]
    expected = []
    for doc, text, _ in docs:
        n, hits, _ = plain_hits(text, named + anonymous, 4)
        expected.append((str(doc), n, hits, plain_hits(text, named, 4)[2]))
    assert got == sorted(expected)


def test_cutting_leaves_the_rest_of_the_text(spark):
    benchmark = spark.createDataFrame([(1, "the quick brown fox"), (2, "lazy dog")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, "See: The quick, brown FOX! runs over a lazy-dog."), (2, "clean text"), (3, None)], "doc_id long, text string"
    )
    found = dc.find_passages(docs, benchmark)
    assert {r["doc_id"]: r["text"] for r in dc.remove_passages(found).collect()} == {
        1: "See: ! runs over a .", 2: "clean text", 3: None,
    }
    verdicts = {r["doc_id"]: r["contaminated"] for r in dc.contamination(found).collect()}
    assert verdicts == {1: True, 2: False, 3: False}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [r["items"] for r in dc.find_passages(docs, benchmark).collect()] == [[]]
    assert dc.find_passages(docs.limit(0), benchmark).count() == 0
