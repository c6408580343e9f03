"""Toxicity classifier: a convolutional network over hashed word embeddings.

A word's embedding is the sum of the hashed embeddings of the word and of its
first bytes, so unseen forms of a learned word still count.  Filters one, two
and three words wide run over the whole text, each filter keeps its strongest
answer, and a linear layer adds them up.  The network is trained in numpy by
stochastic gradient descent.  The decision threshold is set for each language,
which is told from the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm import language_id
from procurelens.llm.decontamination import words_of
from procurelens.llm.sampling import fitting_sample

WIDTHS = (1, 2, 3)
STEM_BYTES = (4, 5, 6, 8)
_BUCKETS = 1 << 17
_PIECE = 100_000
_PAD = [b""] * (max(WIDTHS) - 1)


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def _buckets(words: list[bytes]) -> np.ndarray:
    """Buckets of each word and of its stems (a short word is its own stem)."""
    return np.array([[crc32(w), *(crc32(w[:n], n) for n in STEM_BYTES)] for w in words]) % _BUCKETS


@dataclass
class ToxicityModel:
    """Trained network; the padding and words that were never learned have zero embeddings."""

    embeddings: np.ndarray  # bucket x dimension
    filters: list[np.ndarray]  # for each width: width x dimension x filter
    weights: np.ndarray  # one for each filter of each width
    bias: float = -2.0
    sharpness: float = 1.0
    thresholds: dict[str, float] = field(default_factory=dict)
    languages: language_id.LanguageModel | None = None

    def answers(self, table: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
        """Each width's filters at every place, given the embeddings of the numbered words."""
        length = len(places) - len(_PAD)
        return [sum((table @ f[i])[places[i : i + length]] for i in range(len(f))) for f in self.filters]

    def logits(self, texts: list[bytes | None]) -> np.ndarray:
        """Scores of whole texts.  Long ones are read in pieces that overlap by a filter's width."""
        best = np.zeros((len(texts), len(self.weights)), dtype=np.float32)
        owners: list[int] = []
        edges: list[int] = []  # of the places at which each text's windows begin
        words: list[bytes] = []

        def read() -> None:
            numbers = _Numbers({b"": 0})
            words.append(b"")  # so that the last edge lies inside
            places = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
            table = self.embeddings[_buckets(list(numbers))].sum(axis=1)
            table[0] = 0
            strongest = np.concatenate([np.maximum.reduceat(a, edges)[::2] for a in self.answers(table, places)], axis=1)
            np.maximum.at(best, owners, strongest)
            owners.clear(), edges.clear(), words.clear()

        for owner, text in enumerate(texts):
            own = words_of(text)
            for start in range(0, max(1, len(own)), _PIECE):
                owners.append(owner)
                edges += (len(words), len(words) + max(1, min(_PIECE, len(own) - start)))
                words += own[start : start + _PIECE + len(_PAD)]
                words += [b"", *_PAD]
                if len(words) > _PIECE:
                    read()
        if words:
            read()
        return best @ self.weights + self.bias

    def margins(self, texts: list[bytes | None]) -> np.ndarray:
        """Scores above the threshold of each text's language."""
        common = self.thresholds.get("", 0.0)
        return self.logits(texts) - np.array([self.thresholds.get(self.language(t), common) for t in texts])

    def probabilities(self, texts: list[bytes | None]) -> np.ndarray:
        """0.5 at the threshold of the text's language."""
        return _sigmoid(self.sharpness * self.margins(texts)) if len(texts) else np.zeros(0)

    def language(self, text: bytes | None) -> str:
        if self.languages is None or not language_id.has_letter(text):
            return ""
        return self.languages.languages[int(self.languages.logits(text).argmax())]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """In the widest gap among those that make the fewest mistakes, nearer to the harmless side for the sake of unseen forms."""
    order = np.argsort(logits)
    logits, toxic = logits[order], toxic[order]
    mistakes = np.concatenate(([0], np.cumsum(toxic))) + np.concatenate((np.cumsum((1 - toxic)[::-1])[::-1], [0]))
    edges = np.concatenate(([logits[0] - 1], logits, [logits[-1] + 1]))
    gaps = np.where(mistakes == mistakes.min(), np.diff(edges), -1)
    place = int(gaps.argmax())
    return float(edges[place] + 0.2 * (edges[place + 1] - edges[place]))


def _distinct(buckets: list[np.ndarray]) -> np.ndarray:
    """Marks the first of near copies: texts that agree in three of four minimum hashes."""
    seen: list[dict[int, int]] = [{}, {}, {}, {}]
    first = np.ones(len(buckets), dtype=bool)
    for i, own in enumerate(buckets):
        lowest = [int((own.astype(np.uint32) * np.uint32(odd)).min()) for odd in (2654435761, 2246822519, 3266489917, 668265263)]
        copies = [known.setdefault(low, i) for known, low in zip(seen, lowest)]
        first[i] = max(copies.count(c) if c != i else 0 for c in copies) < 3
    return first


def _associations(buckets: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Signed root of the likelihood ratio between toxic and other texts, for buckets of at least three texts."""
    with_toxic, with_other = (np.zeros(_BUCKETS) for _ in range(2))
    for own, label in zip(buckets, toxic):
        (with_toxic if label else with_other)[own] += 1
    seen = with_toxic + with_other
    expected = np.maximum(seen * toxic.mean(), 1e-9), np.maximum(seen * (1 - toxic.mean()), 1e-9)
    ratio = sum(2 * got * np.log(np.maximum(got, 1e-9) / want) for got, want in zip((with_toxic, with_other), expected))
    return np.where(seen >= 3, np.sqrt(np.maximum(ratio, 0)) * np.sign(with_toxic - expected[0]), 0)


def train(
    texts: list[bytes], toxic: list[int], languages: language_id.LanguageModel | None = None, dimensions: int = 8, filters: int = 4,
    epochs: int = 5, rate: float = 0.05, least: int = 20, seed: int = 0,
) -> ToxicityModel:
    """Fit the network; every fifth text is kept aside to set thresholds.

    The first dimension of the embeddings starts from the words' association
    with toxic texts; words of fewer than three texts are not learned, and near copies
    count once.  A language gets a threshold of its own if at least ``least``
    toxic texts kept aside are in it, and the common one otherwise.
    """
    rng = np.random.default_rng(seed)
    numbers = _Numbers({b"": 0})
    places = [np.array([numbers[w] for w in [*words_of(t), b"", *_PAD]]) for t in texts]
    buckets = _buckets(list(numbers))
    own = [np.unique(buckets[p[: -len(_PAD) - 1]]) if len(p) > len(_PAD) + 1 else buckets[0] for p in places]
    first = np.flatnonzero(_distinct(own))
    texts, places, own, target = [texts[i] for i in first], [places[i] for i in first], [own[i] for i in first], np.array(toxic)[first]
    kept = np.arange(len(texts)) % 5 == 4 if len(texts) >= 50 else np.zeros(len(texts), dtype=bool)
    fitted = np.flatnonzero(~kept)

    start = _associations([own[i] for i in fitted], target[fitted])
    embeddings = rng.normal(0, 0.05, (_BUCKETS, dimensions)).astype(np.float32) * (start != 0)[:, None]
    embeddings[:, 0] = start / 10
    shapes = [(width, dimensions, filters) for width in WIDTHS]
    model = ToxicityModel(embeddings, [rng.normal(0, 0.3, s).astype(np.float32) for s in shapes], np.full(len(WIDTHS) * filters, 0.2))
    for f in model.filters:
        f[:, 0] = np.abs(f[:, 0])
    learner = _Learner(model, buckets, start != 0, rate)
    for _ in range(epochs):
        for i in rng.permutation(fitted):
            learner.step(places[i], target[i])
    some = np.flatnonzero(kept) if target[kept].any() and not target[kept].all() else np.arange(len(texts))
    _calibrate(model, [texts[i] for i in some], target[some], languages, least)
    return model


class _Learner:
    """Adagrad steps that touch only the words behind each filter's strongest answer."""

    def __init__(self, model: ToxicityModel, buckets: np.ndarray, learned: np.ndarray, rate: float):
        self.model, self.buckets, self.learned, self.rate = model, buckets, learned, rate
        self.seen = np.full(len(learned), 1.0)
        self.seen_filters = [np.full(len(f), 1.0) for f in model.filters]
        self.seen_weights = 1.0

    def step(self, places: np.ndarray, toxic: int) -> None:
        model = self.model
        words, inside = np.unique(places, return_inverse=True)
        table = model.embeddings[self.buckets[words]].sum(axis=1)
        table[words == 0] = 0
        answers = model.answers(table, inside)
        strongest = [a.argmax(axis=0) for a in answers]
        best = np.concatenate([a.max(axis=0) for a in answers])
        pooled = np.maximum(best, 0)
        error = float(_sigmoid(pooled @ model.weights + model.bias)) - toxic
        if abs(error) < 0.02:
            return
        back = (error * model.weights * (best > 0)).reshape(len(WIDTHS), -1)
        self.seen_weights += error**2
        model.weights -= self.rate / np.sqrt(self.seen_weights) * error * pooled
        model.bias -= self.rate / np.sqrt(self.seen_weights) * error
        for k, filters in enumerate(model.filters):
            for offset in range(len(filters)):
                at = inside[strongest[k] + offset]
                change = filters[offset].T * back[k][:, None]  # filter x dimension
                self.seen_filters[k][offset] += (back[k] ** 2).sum()
                filters[offset] -= self.rate / np.sqrt(self.seen_filters[k][offset]) * (table[at] * back[k][:, None]).T
                touched = self.buckets[words[at]]
                np.add.at(self.seen, touched, (change**2).sum(axis=1)[:, None])
                scale = self.rate / np.sqrt(self.seen[touched]) * self.learned[touched]
                np.subtract.at(model.embeddings, touched, (scale[:, :, None] * change[:, None, :]).astype(np.float32))


def _calibrate(
    model: ToxicityModel, texts: list[bytes], toxic: np.ndarray, languages: language_id.LanguageModel | None, least: int
) -> None:
    model.languages = languages
    logits, spoken = model.logits(texts), np.array([model.language(t) for t in texts])
    model.thresholds = {"": _threshold(logits, toxic)}
    for language in set(spoken.tolist()) - {""}:
        own = spoken == language
        if toxic[own].sum() >= least and (toxic[own] == 0).any():
            model.thresholds[language] = _threshold(logits[own], toxic[own])
    margins = model.margins(texts)
    model.sharpness = float(min(2.0 ** np.arange(-4, 3, 0.25), key=lambda s: np.logaddexp(0, -s * margins * (2 * toxic - 1)).mean()))


def train_on(
    docs: DataFrame, labels: DataFrame, per_label: int = 2000, max_chars: int = 20_000, per_language: int = 500
) -> ToxicityModel | None:
    """Train on labelled documents: a sample bounded by ``per_label`` texts of up to ``max_chars`` characters for each label.

    Languages are learned from up to ``per_language`` texts of each in that sample, chosen by a hash of the text.

    ``docs`` has ``doc_id``, ``text`` and ``lang`` (which only teaches to tell
    languages from texts), ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  ``None`` unless both labels occur.
    """
    marked = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = fitting_sample(docs.select("doc_id", "text", "lang").join(marked, "doc_id"), "toxic", per_label, max_chars)
    if sample["toxic"].nunique() < 2:
        return None
    texts = [t.encode() for t in sample["text"]]
    spoken = pd.DataFrame({"text": texts, "lang": sample["lang"], "draw": list(map(crc32, texts))}).dropna(subset=["lang"])
    spoken = spoken.sort_values(["draw", "text"]).groupby("lang").head(per_language)
    languages = language_id.train(list(spoken["text"]), list(spoken["lang"])) if len(spoken) else None
    return train(texts, [int(x) for x in sample["toxic"]], languages)


def scorer(spark: SparkSession, model: ToxicityModel | None) -> Callable[[str], Column]:
    """A function from a text column to the calibrated probability of being toxic, 0 without a model.

    Null and wordless texts are scored like a text without any toxic word.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        known = shared.value
        return pd.Series(known.probabilities(list(texts)) if known else np.zeros(len(texts)), dtype=float)

    return lambda column: probability(F.col(column).cast("binary"))


def score(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id") -> DataFrame:
    """``(doc_id, score, predicted)`` of every row, from the whole text alone; ``predicted`` is 1 from a score of 0.5 on.

    Null and wordless texts get a score like any other.  Repeated rows stay repeated, and an empty table gives an empty one.
    """
    scored = docs.select(F.col(id_col).alias("doc_id"), scorer(docs.sparkSession, model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
