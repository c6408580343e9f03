"""Language identification by averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed character n-grams (runs of
one to four UTF-8 bytes of letters, word ends included).  Embeddings and softmax
are trained together by stochastic gradient descent.  The probabilities are calibrated
on texts kept aside, and so is the threshold below which an answer is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.sampling import fitting_sample

UNDETERMINED = "und"
GRAM_BYTES = (1, 2, 3, 4)
_BUCKET_BITS = 16
_PIECE = 1 << 20
# ASCII letters in lower case; every other ASCII character ends a word.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def has_letter(text: bytes | None) -> bool:
    if not text:
        return False
    letters = text.translate(_LETTERS)
    return any(97 <= c <= 122 for c in letters[:4096]) or any(map(str.isalpha, letters.decode("utf-8", "replace")))


def _grams(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of the n-grams of a text, in pieces of bounded size."""
    letters = b" " + b" ".join(text.translate(_LETTERS).split()) + b" "
    for start in range(0, len(letters), _PIECE):
        codes = np.frombuffer(letters[start : start + _PIECE + max(GRAM_BYTES)], dtype=np.uint8).astype(np.uint32)
        packed, found = codes, []
        for size in GRAM_BYTES:
            if size > 1:
                packed = (packed[:-1] << np.uint32(8)) | codes[size - 1 :]
            mixed = (packed + np.uint32(size)) * np.uint32(0x9E3779B1)
            found.append(mixed >> np.uint32(32 - _BUCKET_BITS))
        yield np.concatenate(found)


@dataclass
class LanguageModel:
    """Trained model: every n-gram's contribution to each language's logit."""

    languages: list[str]
    gram_logits: np.ndarray
    sharpness: float = 1.0
    threshold: float = 0.0

    def logits(self, text: bytes | None) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for grams in _grams(text or b""):
            tally = np.bincount(grams, minlength=len(self.gram_logits))
            total += tally @ self.gram_logits if len(grams) > 1 << 15 else self.gram_logits[grams].sum(axis=0)
            count += len(grams)
        return total / max(count, 1)

    def probabilities(self, text: bytes | None) -> np.ndarray:
        return _softmax(self.logits(text) * self.sharpness)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(
    texts: list[bytes], languages: list[str], dimensions: int = 16, epochs: int = 3, rate: float = 2.0, max_error: float = 0.01, seed: int = 0
) -> LanguageModel:
    """Fit the model; every fifth text only calibrates probabilities and rejection.

    ``max_error`` is the share of wrong answers accepted among those not rejected.
    """
    names = sorted(set(languages))
    target = np.array([names.index(x) for x in languages])
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (1 << _BUCKET_BITS, dimensions)).astype(np.float32)
    weights = rng.normal(0, 0.1, (dimensions, len(names))).astype(np.float32)
    kept = np.arange(len(texts)) % 5 == 4 if len(texts) >= 20 else np.zeros(len(texts), dtype=bool)
    fitted = np.flatnonzero(~kept)
    tallies = {i: [np.unique(grams, return_counts=True) for grams in _grams(texts[i])] for i in fitted}
    steps, done = epochs * len(fitted), 0
    for _ in range(epochs):
        for i in rng.permutation(fitted):
            step = rate * (1 - done / steps)
            done += 1
            for grams, counts in tallies[i]:
                shares = (counts / counts.sum()).astype(np.float32)
                mean = shares @ embeddings[grams]
                error = _softmax(mean @ weights)
                error[target[i]] -= 1
                change = weights @ error
                weights -= step * 0.1 * np.outer(mean, error)
                embeddings[grams] -= step * np.outer(shares, change).astype(np.float32)
    model = LanguageModel(names, (embeddings @ weights).astype(np.float32))
    if kept.any():
        logits = np.array([model.logits(texts[i]) for i in np.flatnonzero(kept)])
        truth = target[kept]
        loss = lambda s: -np.log(_softmax(logits * s)[np.arange(len(truth)), truth] + 1e-12).mean()
        model.sharpness = float(min(2.0 ** np.arange(-2, 7, 0.25), key=loss))
        sure = _softmax(logits * model.sharpness)
        order = np.argsort(-sure.max(axis=1))
        wrong = np.cumsum(sure.argmax(axis=1)[order] != truth[order]) / np.arange(1, len(order) + 1)
        accepted = np.flatnonzero(wrong <= max_error)
        model.threshold = float(sure.max(axis=1)[order][accepted[-1]]) if len(accepted) else 1.0
    return model


def train_on(docs: DataFrame, per_language: int = 400, max_chars: int = 20_000) -> LanguageModel | None:
    """Train on a sample of ``docs`` (``doc_id``, ``text``, ``lang``), bounded by ``per_language`` and ``max_chars``.

    ``None`` if no row has both a text and a language.
    """
    sample = fitting_sample(docs.select("doc_id", F.col("text"), "lang"), "lang", per_language, max_chars)
    return train([t.encode() for t in sample["text"]], list(sample["lang"])) if len(sample) else None


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id") -> DataFrame:
    """``(doc_id, lang_pred, score, rejected)`` of every row, from the whole text alone.

    ``score`` is the calibrated probability of ``lang_pred``; ``rejected`` marks
    answers below the model's threshold.  A null text or one without a letter is
    ``und`` with score 0 and rejected, and so is every text if there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                if known is None or not has_letter(text):
                    rows.append((UNDETERMINED, 0.0, True))
                    continue
                sure = known.probabilities(text)
                best = int(sure.argmax())
                rows.append((known.languages[best], float(sure[best]), bool(sure[best] < known.threshold)))
            found = pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"])
            yield found.assign(doc_id=batch["doc_id"])[["doc_id", "lang_pred", "score", "rejected"]]

    slim = docs.select(F.col(id_col).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    id_type = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInPandas(predict, f"doc_id {id_type}, lang_pred string, score double, rejected boolean")
