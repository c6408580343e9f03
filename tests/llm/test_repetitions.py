import random

import pytest

from procurelens.llm import repetitions


def plain_runs(words, least):
    """Every stretch that keeps a period and can't grow, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def plain_lyndon(symbols):
    best = []
    for i in range(len(symbols)):
        lyndon = [j for j in range(i + 1, len(symbols) + 1) if all(symbols[i:j] < symbols[k:j] for k in range(i + 1, j))]
        best.append(max(lyndon) - i)
    return best


def test_lyndon_words_of_all_short_sequences():
    rng = random.Random(5)
    for _ in range(600):
        symbols = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(1, 14))]
        names = {s: n for n, s in enumerate(sorted(set(symbols)))}
        symbols = [names[s] for s in symbols]
        assert repetitions.lyndon_lengths(symbols) == plain_lyndon(symbols), symbols
    assert repetitions.lyndon_lengths([]) == []


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_equal_a_plain_search(least):
    rng = random.Random(least)
    for _ in range(400):
        words = [b"%d" % rng.randrange(rng.randint(1, 5)) for _ in range(rng.randint(0, 40))]
        at = rng.randint(0, len(words))
        words[at:at] = words[at : at + rng.randint(0, 9)] * rng.randint(0, 4)
        assert repetitions.runs_of(words, least) == plain_runs(words, least), words


def test_long_texts():
    assert repetitions.runs_of([b"la"] * 300_000) == [(0, 300_000, 1)]
    passage = [b"%d" % i for i in range(50_000)]
    assert repetitions.runs_of([b"x", *passage, *passage, b"x"]) == [(1, 100_000, 50_000)]
    one, two = [b"a"], [b"a", b"b"]
    while len(two) < 100_000:  # every prefix is full of runs
        one, two = two, two + one
    assert len(repetitions.runs_of(two)) > 1000


def test_odd_rows(spark):
    chorus = "la di da " * 5
    rows = [(1, f"So {chorus}dum", 7), (1, f"So {chorus}dum", 7), (2, None, 1), (3, "", 1), (4, " \n\t", 1), (None, "é " * 12, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = sorted((r["doc_id"] or 0, [tuple(run) for run in r["runs"]], r["collapsed"]) for r in repetitions.find_repetitions(docs).collect())
    assert found == [
        (0, [(0, 12, 1)], "é"), (1, [(1, 15, 3)], "So la di da dum"), (1, [(1, 15, 3)], "So la di da dum"), (2, [], ""), (3, [], ""), (4, [], ""),
    ]
    assert repetitions.find_repetitions(docs.limit(0)).count() == 0
