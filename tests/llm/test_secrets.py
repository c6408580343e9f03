import random
import re
import time

from procurelens.llm import secrets

# All credentials in this file are made up for the tests.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain_spans(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text or "") if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def listed(found):
    rows = found.select("doc_id", secrets.span_list("spans").alias("spans")).collect()
    return {r["doc_id"]: r["spans"] for r in rows}


def test_pattern_spans_match_a_plain_search(spark):
    rng = random.Random(7)
    parts = ["token", "Password", "api_key", "APIKEY", " ", "=", ": ", '"', "'", "é", "\U0001f600", "\n", "abc", "9f8e7d6c5b4a",
             "0123456789ab", "AKIA", "QWERTYUIOP", "ZXCVB12345", "secret=", "x", "-", "ſecret=abcdefgh"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += ["token=token: abcdefgh", None, "", "secret=abc123; " * 2500, "é password = 'hunter22'"]
    docs = spark.createDataFrame([(i, t, "a", "clash") for i, t in enumerate(texts)], "doc_id long, text string, source string, spans string")
    for doc, spans in listed(secrets.find_secrets(docs)).items():
        kept = ",".join(s for s in spans.split(",") if not s.startswith("bare"))
        assert kept == plain_spans(texts[doc]), texts[doc]


def test_ownership_separates_examples_from_live_values(spark):
    live, example = "k3y9Zq8Lm2Xw7Rt5Vb1N", "0123456789abcdef01234567"
    rows = [(1, f"token = {live}", "a"), (2, f"see {live} here", "a"), (2, f"see {live} here", "a"), (3, "never4seen7in9context2", "b"),
            (4, None, "b"), (None, f"secret: {live}", None)]
    rows += [(10 + i, f"é hash {example} and {example}", f"owner{i % 3}") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secrets.find_secrets(docs, min_owners=3)
    assert found.count() == len(rows)
    spans = {r["doc_id"]: r["spans"] for r in found.collect()}
    assert [(s["kind"], s["live"], s["owners"], s["repositories"]) for s in spans[1]] == [("assign", True, 2, 3)]
    assert [(s["kind"], s["start"], s["end"]) for s in spans[2]] == [("bare", 4, 24)]
    assert spans[3] == spans[4] == []
    assert [(s["kind"], s["live"], s["owners"]) for s in spans[10]] == [("hex", False, 3)] * 2
    texts = {r["doc_id"]: r["text"] for r in secrets.redact(docs, found).collect()}
    assert texts[1] == texts[None].replace("secret", "token") == "[SECRET]" and texts[2] == "see [SECRET] here"
    assert texts[4] is None and texts[10] == rows[6][1]
    assert secrets.redact(docs, found).count() == len(rows)


def test_copies_without_context_are_found_in_sentences_and_addresses(spark):
    short, padded = "hx7Qp2", "Zk3/vT+9aLmQ0w=="
    texts = [f"password = {short}.", f"It is {short}.", f"see /a?key={short}&b", f"at https://example.com/{short}/in", f"({short})", f"x{short} {short}x",
             f"token: {padded}", f"use {padded}, or k={padded}"]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    hidden = [r["text"] for r in secrets.redact(docs, secrets.find_secrets(docs)).orderBy("doc_id").collect()]
    assert hidden == ["[SECRET]", "It is [SECRET].", "see /a?key=[SECRET]&b", "at https://example.com/[SECRET]/in", "([SECRET])", texts[5],
                      "[SECRET]", "use [SECRET], or k=[SECRET]"]


def test_copies_of_words_are_found_unless_many_use_them(spark):
    texts = [("password = correcthorse", "a"), ("try correcthorse now", "b"), ("secret: because", "a"), ("why because", "b"), ("or because", "c")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, text string, source string")
    assert listed(secrets.find_secrets(docs)) == {0: "assign:0:23", 1: "bare:4:16", 2: "assign:0:15", 3: "", 4: ""}


def test_time_is_linear_in_very_long_tokens(spark):
    size = 1_000_000
    texts = ["a.b-" * (size // 4), "a" + "-" * size, "abcde" + "/" * size, "x" * size + "=", "token=" + "ab=" * (size // 3),
             "password=" + "y" * size + "=z", "see hx7Qp2", "token = hx7Qp2"]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    started = time.monotonic()
    found = listed(secrets.find_secrets(docs))
    assert time.monotonic() - started < 60
    assert found[6] == "bare:4:10" and found[5] == f"assign:0:{len(texts[5])}"
    assert [found[i] for i in range(4)] == [""] * 4


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert secrets.find_secrets(docs).count() == 0
