"""The documents that match each query best, ranked by the words they share.

Every document becomes a sparse vector of the queries' terms, in which a term's value grows
with its occurrences and falls with the document's length; a query weighs rare terms
more.  Scores are inner products in whole numbers, so they are the same wherever they are
computed.  Each task arranges its documents in ball trees and, for each query, reads
only the leaves that may still hold one of the best documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.llm.ball_tree import BallTree, Best
from procurelens.llm.decontamination import words_of
from procurelens.session import run_folder

MAX_BROADCAST_TERMS = 20_000
_BLOCK = 10_000  # documents in one tree
_NO_ID = 2**63 - 1  # stands for a missing id, behind all others


def _query_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"item_id": batch["item_id"], "terms": [sorted(set(words_of(text))) for text in batch["text"]]})


def _vectors(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """``id, n_terms, terms, counts`` of the documents with any term; ``terms`` are places in the given list."""
    shared = docs.sparkSession.sparkContext.broadcast({term: number for number, term in enumerate(terms, 1)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for batch in batches:
            sizes, places, counts = [], [], []
            for text in batch["text"]:
                words = words_of(text)
                found = Counter(filter(None, map(number, words)))
                sizes.append(len(words))
                places.append(np.fromiter(found.keys(), dtype=np.int32, count=len(found)) - 1)
                counts.append(np.fromiter(found.values(), dtype=np.int32, count=len(found)))
            rows = pd.DataFrame({"id": batch["id"], "n_terms": sizes, "terms": places, "counts": counts})
            yield rows[rows["n_terms"] > 0]

    return docs.mapInPandas(count, "id long, n_terms long, terms array<int>, counts array<int>")


@dataclass
class _Queries:
    """What a task must know: the queries and the corpus figures behind the scores."""

    terms: list[np.ndarray]  # of each query
    weights: np.ndarray  # of each term
    documents: int
    words: int

    def tree(self, rows: pd.DataFrame) -> BallTree:
        """A term's value saturates with its count in the document, which weighs less the longer the document is."""
        sizes = rows["terms"].map(len).to_numpy()
        terms, counts = np.concatenate(list(rows["terms"])), np.concatenate(list(rows["counts"])).astype(np.int64)
        lengths = np.array([50 + 50 * n * self.documents // self.words for n in rows["n_terms"].tolist()])
        values = 1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(lengths, sizes))
        return BallTree(rows["id"].to_numpy(), np.repeat(np.arange(len(rows)), sizes), terms, values, np.sqrt(np.maximum(self.weights, 1)))


def _best_of_task(batches: Iterator[pd.DataFrame], queries: _Queries, top: int) -> Iterator[pd.DataFrame]:
    best = [Best(top) for _ in queries.terms]
    weights = np.zeros_like(queries.weights)
    for batch in batches:
        for first in range(0, len(batch), _BLOCK):
            tree = queries.tree(batch.iloc[first : first + _BLOCK])
            for wanted, found in zip(queries.terms, best):
                weights[wanted] = queries.weights[wanted]
                tree.search(wanted, weights, found)
                weights[wanted] = 0
    for number, found in enumerate(best):
        yield pd.DataFrame({"query": number, "id": found.ids, "score": found.scores})


def search(docs: DataFrame, items: DataFrame, top: int = 50, max_broadcast_terms: int = MAX_BROADCAST_TERMS) -> DataFrame:
    """The ``top`` best documents for each row of ``items``: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` (a whole number) and ``text``, ``items`` has ``item_id`` and ``text``.  A term is a run
    of ASCII letters, digits and any non-ASCII characters; A-Z count as a-z.  Only scores above 0 are
    returned, equal ones by ascending id, so an item may get fewer documents or none; null, empty
    and wordless texts match nothing.  Repeated documents are ranked each, as are different items of one id; exact repeats of an item
    count once.  Documents without an id come behind their equals.  Empty tables give an empty result, and other columns are ignored.

    Items are broadcast in slices of about ``max_broadcast_terms`` terms, and the documents are searched for one slice after another.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "ranked_search")
    id_type = items.schema["item_id"].dataType.simpleString()
    questions = items.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    questions.mapInPandas(_query_terms, f"item_id {id_type}, terms array<binary>").where("size(terms) > 0").write.parquet(f"{folder}/items")
    questions = spark.read.parquet(f"{folder}/items")
    slices = -(-(questions.agg(F.sum(F.size("terms"))).first()[0] or 0) // max_broadcast_terms)
    slim = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), F.col("text").cast("binary").alias("text"))
    found = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for part in range(slices):
        asked = questions.where(F.expr(f"pmod(xxhash64(item_id, terms), {slices})") == part).collect()
        if asked:
            found = found.union(_search_slice(slim, asked, id_type, top, f"{folder}/vectors-{part}"))
    return found


def _search_slice(docs: DataFrame, asked: list, id_type: str, top: int, folder: str) -> DataFrame:
    spark = docs.sparkSession
    terms = sorted({bytes(term) for row in asked for term in row["terms"]})
    number = {term: place for place, term in enumerate(terms)}
    _vectors(docs, terms).write.parquet(folder)
    vectors = spark.read.parquet(folder)
    documents, words = vectors.agg(F.count("*"), F.sum("n_terms")).first()
    holders = [0] * len(terms)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    weights = np.array([int(1000 * math.log((2 * documents + 2) / (2 * held + 1))) for held in holders])
    queries = _Queries([np.array([number[bytes(t)] for t in row["terms"]]) for row in asked], weights, documents, words or 0)
    shared = spark.sparkContext.broadcast(queries)
    scored = vectors.where("size(terms) > 0").mapInPandas(
        lambda batches: _best_of_task(batches, shared.value, top), "query int, id long, score long"
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = spark.createDataFrame([(place, row["item_id"]) for place, row in enumerate(asked)], f"query int, item_id {id_type}")
    return ranked.join(names, "query").select("item_id", "rank", F.when(F.col("id") != _NO_ID, F.col("id")).alias("doc_id"), "score")
