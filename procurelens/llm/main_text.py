"""Main text of web pages by a linear-chain conditional random field.

A page is a chain of text blocks, each of which belongs to the main text or not.
Features of a block are the elements and attribute names around it and the shape
of its text; neighbouring blocks influence each other.  The field is trained on
labelled pages and decoded by Viterbi.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.page_blocks import Block, blocks, labelled_pages

# Words of attribute names that mean the same to a reader share one feature.
NAME_GROUPS = {
    "menu": "menu nav navbar navigation breadcrumb breadcrumbs toolbar tabs",
    "ad": "ad ads adv advert adverts advertisement sponsor sponsored promo promotion banner",
    "notice": "cookie cookies consent notice gdpr popup modal dialog alert overlay",
    "comment": "comment comments commentlist disqus reply replies respond discussion",
    "aside": "sidebar aside related recommended widget share social teaser",
    "form": "form newsletter subscribe signup login search",
    "edge": "header masthead footer copyright legal contentinfo",
    "main": "article content main post entry story body text",
}
_GROUP_OF = {word: group for group, words in NAME_GROUPS.items() for word in words.split()}


def features(block: Block) -> list[str]:
    """Names of the features that a block has."""
    length, text = len(block.text), block.text
    found = {f"in:{tag}" for tag in block.tags} | {f"named:{_GROUP_OF[n]}" for n in block.tags + block.names if n in _GROUP_OF}
    found.add(f"tag:{block.tags[-1] if block.tags else ''}")
    found.add("long" if length > 150 else "middling" if length > 40 else "short")
    if block.linked * 2 > length:
        found.add("linked")
    if text[-1] in ".!?…\"”":
        found.add("sentence")
    return sorted(found | {"any"})


class BlockField:
    """Weights of a two-label chain: ``emit`` by feature and label, ``move`` from label to label."""

    def __init__(self, names: list[str]):
        self.numbers = {name: i for i, name in enumerate(names)}
        self.emit = np.zeros((len(names), 2))
        self.move = np.zeros((2, 2))

    def scores(self, chain: list[Block]) -> np.ndarray:
        known = [[self.numbers[f] for f in features(b) if f in self.numbers] for b in chain]
        return np.array([self.emit[k].sum(axis=0) for k in known])

    def decode(self, chain: list[Block]) -> list[bool]:
        """The most probable labels of a page's blocks."""
        if not chain:
            return []
        (a, b), back = self.scores(chain[:1])[0].tolist(), []
        (aa, ab), (ba, bb) = self.move.tolist()
        for x, y in self.scores(chain[1:]).tolist() if len(chain) > 1 else ():
            back.append((b + ba > a + aa, b + bb > a + ab))
            a, b = max(a + aa, b + ba) + x, max(a + ab, b + bb) + y
        labels = [b > a]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(values - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def train(pages: list[str], rounds: int = 600, rate: float = 0.1, decay: float = 1e-3) -> BlockField:
    """Fit the field to pages whose main text is marked ``data-text``, by gradient ascent on the log-likelihood."""
    chains = [c for c in map(blocks, pages) if c]
    field = BlockField(sorted({f for c in chains for b in c for f in features(b)}))
    present = [np.array([[name in own for name in field.numbers] for own in (set(features(b)) for b in c)], dtype=float) for c in chains]
    truth = [np.eye(2)[[int(b.labelled) for b in c]] for c in chains]
    for _ in range(rounds):
        emit, move = -decay * field.emit, -decay * field.move
        for have, labels in zip(present, truth):
            scores = have @ field.emit
            ahead, behind = scores.copy(), np.zeros_like(scores)
            for i in range(1, len(scores)):
                ahead[i] += _log_sum(ahead[i - 1][:, None] + field.move, 0)
            for i in range(len(scores) - 2, -1, -1):
                behind[i] = _log_sum(field.move + (scores[i + 1] + behind[i + 1])[None, :], 1)
            total = _log_sum(ahead[-1], 0)
            emit += have.T @ (labels - np.exp(ahead + behind - total)) / len(chains)
            pairs = ahead[:-1, :, None] + field.move + (scores + behind)[1:, None, :] - total
            move += (labels[:-1].T @ labels[1:] - np.exp(pairs).sum(axis=0)) / len(chains)
        field.emit += rate * emit
        field.move += rate * move
    return field


@cache
def default_field() -> BlockField:
    """The field trained on the package's own labelled pages."""
    return train(labelled_pages())


def main_text(page: str | None, field: BlockField) -> str:
    """Blocks of the main text in page order, one a line; empty if there is none."""
    chain = blocks(page)
    return "\n".join(b.text for b, kept in zip(chain, field.decode(chain)) if kept)


def extract(pages: DataFrame, field: BlockField | None = None, html_col: str = "html") -> DataFrame:
    """``pages`` without ``html``, but with ``text``: the main text of the whole page.

    Null and empty pages have an empty text.  Existing columns ``text`` are
    replaced, all others stay.
    """
    shared = pages.sparkSession.sparkContext.broadcast(field or default_field())

    @F.pandas_udf("string")
    def text(markup: pd.Series) -> pd.Series:
        return markup.map(lambda page: main_text(page, shared.value), na_action=None)

    return pages.withColumn("text", text(F.coalesce(F.col(html_col), F.lit("")))).drop(html_col)
