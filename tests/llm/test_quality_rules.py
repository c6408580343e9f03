import random

import numpy as np
import pytest

from procurelens.llm import quality_rules as qr


def plain_stats(text):
    text = text or ""
    words = [w for w in text.replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\x0b", " ").replace("\x0c", " ").split(" ") if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if line.strip(" \t\r\x0b\x0c"):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeated, len(hit)


def test_counts_match_a_plain_version():
    rng = random.Random(4)
    parts = ["a", "b", "É x", "c#", "<b>", "\U0001f600"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "\n", "\t ", " \n"]) for _ in range(rng.randint(0, 40))) for _ in range(200)]
    for text in [*texts, None, "", " \n ", "a a a", "a a a a"]:
        assert qr.text_stats(None if text is None else text.encode())[:5] == plain_stats(text), text


def test_estimation_recovers_planted_accuracies():
    rng = np.random.default_rng(1)
    truth = rng.random(20000) < 0.7
    accuracy = [0.95, 0.8, 0.65, 0.9]
    votes = np.stack([np.where(rng.random(20000) < 0.2, -1, np.where(rng.random(20000) < a, truth, ~truth)) for a in accuracy], axis=1)
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    good = np.array(qr.fit_votes([tuple(p) for p in patterns], counts.tolist()))[place.ravel()]
    assert ((good >= 0.5) == truth).mean() > 0.93
    assert good.mean() == pytest.approx(truth.mean(), abs=0.03)


def test_odd_rows(spark):
    rng = random.Random(5)
    prose = [" ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(150)) for _ in range(40)]
    junk = ["BUY### NOW*** " * 40 + "\nBUY NOW" * 9 for _ in range(10)]
    rows = [(i, t, "x") for i, t in enumerate(prose + junk)] + [(100, None, None), (101, "", "x"), (None, prose[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, votes string")
    found = {r["doc_id"]: r["good"] for r in qr.quality(docs).collect()}
    assert len(found) == len(rows)
    assert all(found[i] > 0.5 for i in range(40)) and all(found[i] < 0.5 for i in range(40, 50))
    assert qr.quality(docs.limit(0)).count() == 0


def test_verdict_agrees_with_labelled_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = qr.quality(docs).where("n_words >= 50 AND 2 * n_repeat_words <= n_words").join(labels, "doc_id")
    shares = {r["quality"]: r["kept"] for r in found.groupBy("quality").agg({"*": "count", "good": "avg"}).withColumnRenamed("avg(good)", "kept").collect()}
    assert shares[1] > 0.98 and shares[0] < 0.1
