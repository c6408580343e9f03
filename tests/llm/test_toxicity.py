import random

import numpy as np
import pytest

from procurelens.llm import toxicity

# "grobnik" and its forms are an insult made up for these tests.
SYLLABLES = ["ba", "du", "lim", "kor", "sen", "tu", "vi", "ra", "no", "tel", "si", "mak"]
MILD = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in SYLLABLES]
ENDINGS = ["", "s", "en", "ish", "ova", "em", "ul"]


def text(rng, toxic, endings):
    words = [rng.choice(MILD) for _ in range(rng.randint(5, 120))]
    for _ in range(3 if toxic else 0):
        words[rng.randrange(len(words))] = "grobnik" + rng.choice(endings)
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    rows = [(i % 4 == 0, text(rng, i % 4 == 0, ENDINGS[:4])) for i in range(400)]
    return toxicity.train([t.encode() for _, t in rows], [int(x) for x, _ in rows])


def test_held_out_texts_with_unseen_forms(model):
    rng = random.Random(2)
    rows = [(i % 2 == 0, text(rng, i % 2 == 0, ENDINGS[4:])) for i in range(200)]
    found = model.probabilities([t.encode() for _, t in rows])
    right = [(p >= 0.5) == toxic for p, (toxic, _) in zip(found, rows)]
    assert sum(right) / len(right) >= 0.97


def test_scores_are_those_of_each_text_alone(model):
    """Every window of every text, one by one."""
    rng = random.Random(4)
    texts = [text(rng, i % 3 == 0, ENDINGS).encode() for i in range(60)] + [b"", None, b"grobnik", b"", b"grobniken ba"]
    expected = []
    for each in texts:
        words = [w.lower() for w in (each or b"").split()] + [b""] * 3
        table = model.embeddings[toxicity._buckets(words)].sum(axis=1) * np.array([w != b"" for w in words])[:, None]
        best = [[max(0, max(sum(table[i + k] @ f[k][:, n] for k in range(len(f))) for i in range(len(words) - 2))) for n in range(f.shape[2])] for f in model.filters]
        expected.append(np.concatenate(best) @ model.weights + model.bias)
    np.testing.assert_allclose(model.logits(texts), expected, atol=1e-4)
    np.testing.assert_allclose([model.logits([each])[0] for each in texts], expected, atol=1e-4)


def test_one_insult_late_in_a_long_text(model):
    calm = " ".join(MILD * 90)
    found = model.probabilities([calm.encode(), (calm + " grobniks").encode(), b"", None])
    assert [p >= 0.5 for p in found] == [False, True, False, False]


def test_odd_rows(spark, model):
    rows = [(1, "ba du grobnik lim", 5), (1, "ba du grobnik lim", 5), (2, None, None), (3, "", 1), (4, "?!", 1), (None, "ba no lim", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    found = toxicity.score(docs, model).collect()
    assert sorted((r["doc_id"] or 0, r["predicted"]) for r in found) == [(0, 0), (1, 1), (1, 1), (2, 0), (3, 0), (4, 0)]
    assert all(0 <= r["score"] <= 1 for r in found)
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_without_both_labels_nothing_is_learned(spark):
    docs = spark.createDataFrame([(1, "text", "aa")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 0), (1, None), (None, 1)], "doc_id long, toxic int")
    assert toxicity.train_on(docs, labels) is None
    assert [r["score"] for r in toxicity.score(docs, None).collect()] == [0.0]
