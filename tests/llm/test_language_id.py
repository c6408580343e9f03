import random

import pytest

from procurelens.llm import language_id as li


def sentence(rng, language):
    syllables = {"aa": ["ba", "du", "lim", "é"], "bb": ["kra", "sto", "wex", "ñ"], "cc": ["oui", "meu", "zer", "ß"]}[language]
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(3, 30)))


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    rows = [(language, sentence(rng, language)) for language in ("aa", "bb", "cc") for _ in range(60)]
    rng.shuffle(rows)
    return li.train([text.encode() for _, text in rows], [language for language, _ in rows])


def test_held_out_accuracy_and_calibration(model):
    rng = random.Random(2)
    rows = [(language, sentence(rng, language)) for language in ("aa", "bb", "cc") for _ in range(50)]
    sure = [model.probabilities(text.encode()) for _, text in rows]
    right = [model.languages[p.argmax()] == language for p, (language, _) in zip(sure, rows)]
    assert sum(right) / len(right) >= 0.98
    assert abs(sum(p.max() for p in sure) / len(sure) - sum(right) / len(right)) < 0.05


def test_long_text_equals_its_repeated_part(model):
    text = b"badulim krasto " * 200_000
    assert model.probabilities(text) == pytest.approx(model.probabilities(text[:1500]), abs=0.01)


def test_odd_rows(spark, model):
    rows = [(1, "ba du lim ba", "x"), (1, "ba du lim ba", "x"), (2, None, None), (3, "", "x"), (4, "12 $ ¿ 99", "x"), (None, "KRA STO WEX", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = {r["doc_id"]: r for r in li.identify(docs, model).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4, None)] == ["aa", "und", "und", "und", "bb"]
    assert found[2]["score"] == 0.0 and found[2]["rejected"]
    assert li.identify(docs.limit(0), model).count() == 0


def test_without_anything_to_learn(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, None, "aa")], "doc_id long, text string, lang string")
    assert li.train_on(docs) is None
    assert {r["lang_pred"] for r in li.identify(docs, None).collect()} == {"und"}
