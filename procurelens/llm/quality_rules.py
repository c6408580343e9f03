"""Document quality by weak supervision.

Simple rules vote for a document, against it, or abstain.  No rule is right all the
time, so expectation-maximisation estimates from all documents how often each
rule votes for good ones and for each kind of bad ones, and a document's quality
is the probability of being good given its votes.  Few rules have few patterns of
votes, so the estimation works on the exact count of each pattern.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.session import checkpoint_root

GOOD, BAD, ABSTAIN = 1, 0, -1
_MARKS = b"#*$%&|<>"
_STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_distinct long, n_upper long, n_letters long"


def _repeated_words(words: list[bytes]) -> tuple[int, int]:
    """Words inside three-word windows that occur twice or more, and distinct words."""
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    if len(ids) < 4:
        return 0, len(numbers)
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, windows, counts = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    repeated = counts[windows] > 1
    hit = np.zeros(len(ids), dtype=bool)
    for offset in range(3):
        hit[offset : offset + len(repeated)] |= repeated
    return int(hit.sum()), len(numbers)


def text_stats(text: bytes | None) -> tuple[int, ...]:
    """Counts over a whole text; words are separated by ASCII white space, a null text has none."""
    text = text or b""
    words = text.split()
    joined = b"".join(words).decode("utf-8", "replace")
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated, distinct = _repeated_words(words)
    symbols = len(text) - len(text.translate(None, _MARKS))
    return len(words), len(joined), symbols, len(lines) - len(set(lines)), repeated, distinct, sum(map(str.isupper, joined)), sum(map(str.isalpha, joined))


def measure(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``doc_id`` and the counts of ``text_stats`` for every row."""
    slim = docs.select(F.col(id_col).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    names = [part.split()[0] for part in _STATS.split(", ")]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            stats = pd.DataFrame([text_stats(t) for t in batch["text"]], columns=names, dtype="int64")
            stats.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield stats

    return slim.mapInPandas(count, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, {_STATS}")


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote from the columns of ``measure``; in between its two bounds a rule abstains."""
    words = F.greatest("n_words", F.lit(1))
    share = lambda column: F.col(column) / words
    length = F.col("word_chars") / words
    capitals = F.col("n_upper") / F.greatest("n_letters", F.lit(1))
    letters = F.col("n_letters") / F.greatest("word_chars", F.lit(1))
    return {
        "symbols": _vote(share("n_symbols") < 0.02, share("n_symbols") > 0.1),
        "repeats": _vote(share("n_repeat_words") < 0.1, share("n_repeat_words") > 0.3),
        "lines": _vote(F.col("n_dup_lines") == 0, F.col("n_dup_lines") > 3),
        "word_length": _vote(length.between(3, 12), ~length.between(2, 20)),
        "capitals": _vote(capitals < 0.15, capitals > 0.4),
        "variety": _vote((share("n_distinct") > 0.25) & (F.col("n_words") >= 50), share("n_distinct") < 0.1),
        "letters": _vote(letters > 0.93, letters < 0.9),
    }


def fit_votes(patterns: list[tuple[int, ...]], counts: list[int], good_share: float = 0.8, most_rounds: int = 500) -> list[float]:
    """Probability of being good for each pattern of votes, by expectation-maximisation until it settles.

    Bad documents are bad in different ways: there is a kind for each rule, whose
    documents that rule votes against, and one that all rules doubt.  How common a kind
    is and how often the other rules vote for and against it come from the counts; votes are
    taken as independent within a kind.  A kind has to explain more documents than half
    its number of estimated rates, or it is dropped.  So several votes against a document
    make it bad, and a vote that stands alone is weighed by how often it errs.
    """
    votes, weight = np.array(patterns), np.array(counts, dtype=float)
    rules = votes.shape[1]
    seen = np.stack([votes == v for v in (GOOD, BAD, ABSTAIN)]).astype(float)  # vote x pattern x rule
    rates = np.tile(np.array([0.8, 0.05, 0.15])[None, :, None], (rules + 2, 1, rules))  # kind x vote x rule
    rates[-1] = np.array([0.2, 0.6, 0.2])[:, None]
    shares = np.append(good_share, np.full(rules + 1, (1 - good_share) / (rules + 1)))
    own = np.arange(rules)
    chances = np.zeros((len(votes), rules + 2))
    for _ in range(most_rounds):
        rates[own + 1, :, own] = [0.005, 0.99, 0.005]
        with np.errstate(divide="ignore"):  # a dropped kind has share 0
            logs = np.einsum("vpr,kvr->pk", seen, np.log(rates)) + np.log(shares)
        new = np.exp(logs - logs.max(axis=1, keepdims=True))
        new /= new.sum(axis=1, keepdims=True)
        settled, chances = np.abs(new - chances).max() < 1e-9, new
        if settled:
            break
        members = chances * weight[:, None]
        explained = np.maximum(members.sum(axis=0) - rules, 0)
        explained[0] = max(explained[0], 1)
        shares = explained / explained.sum()
        tallies = np.einsum("vpr,pk->kvr", seen, members) + 1
        rates = tallies / tallies.sum(axis=1, keepdims=True)
    return chances[:, 0].tolist()


def quality(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts, votes and the probability ``good`` for every row of ``docs``.

    An empty table gives an empty result; null and empty texts are measured as
    texts without words.  Repeated rows each count as evidence.
    """
    checkpoint_root(docs.sparkSession)
    rules = rule_votes()
    voted = measure(docs, id_col).withColumn("votes", F.array(*rules.values())).checkpoint()
    patterns = [(tuple(r["votes"]), r["count"]) for r in voted.groupBy("votes").count().collect()]  # 3 ** rules at most
    if not patterns:
        return voted.withColumn("good", F.lit(None).cast("double"))
    chances = fit_votes(*map(list, zip(*patterns)))
    known = docs.sparkSession.createDataFrame([(list(p), c) for (p, _), c in zip(patterns, chances)], "votes array<int>, good double")
    return voted.join(F.broadcast(known), "votes")
