"""Finding and removing benchmark passages in training documents.

The word windows of all benchmark items form a set that is broadcast to the
tasks, which scan every document's windows against it.  The set is cut into
slices of a fixed number of windows, so the broadcast stays bounded however many
benchmarks there are: the documents pass over one slice after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.session import checkpoint_root

WINDOW_WORDS = 13
MAX_BROADCAST_WINDOWS = 500_000
# A word is a run of ASCII letters, digits and any non-ASCII characters; A-Z count as a-z.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


def _windows(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for item, text in zip(batch["item_id"], batch["text"]):
            words = words_of(text)
            for start in range(max(1, len(words) - size + 1) if words else 0):
                found.append((b" ".join(words[start : start + size]), item))
        yield pd.DataFrame(found, columns=["passage", "item_id"])


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``(passage, items)``: each distinct window with the items (as strings) that have it.

    A shorter item is one window; a null or wordless one has none.
    """
    slim = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text"))
    found = slim.mapInPandas(lambda batches: _windows(batches, size), "passage binary, item_id string")
    return found.groupBy("passage").agg(F.sort_array(F.collect_set("item_id")).alias("items"))


class WindowSet:
    """Windows of words with a fast scan over long texts.

    Words are numbered; a text's word numbers are hashed over every window
    length that occurs, and only equal hashes are compared word by word.
    """

    def __init__(self, passages: dict[bytes, list[str]]):
        self.passages = passages
        self.numbers: dict[bytes, int] = {}
        hashes: dict[int, list[int]] = {}
        for passage in passages:
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in passage.split()], dtype=np.uint64)
            hashes.setdefault(len(ids), []).append(int(self._hash(ids, len(ids))[0]))
        self.hashes = {length: np.unique(np.array(h, dtype=np.uint64)) for length, h in hashes.items()}

    @staticmethod
    def _hash(ids: np.ndarray, length: int) -> np.ndarray:
        total = np.zeros(len(ids) - length + 1, dtype=np.uint64)
        for i in range(length):
            total = total * _MIX + ids[i : i + len(total)]
        return total

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie inside an occurrence of a window, and the items those windows belong to."""
        hit, items = np.zeros(len(words), dtype=bool), set()
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), dtype=np.uint64, count=len(words))
        unknown = np.flatnonzero(np.concatenate(([True], ids == 0, [True])))
        longest = int(np.diff(unknown).max()) - 1  # of the runs of known words
        for length, known in self.hashes.items():
            if length > longest:
                continue
            values = self._hash(ids, length)
            places = np.minimum(np.searchsorted(known, values), len(known) - 1)
            for start in np.flatnonzero(known[places] == values).tolist():
                owners = self.passages.get(b" ".join(words[start : start + length]))
                if owners is not None:
                    hit[start : start + length] = True
                    items.update(owners)
        return hit, items


def _slices(windows: DataFrame, most: int) -> list[DataFrame]:
    parts = max(1, -(-windows.count() // most))
    return [windows.where(F.expr(f"pmod(xxhash64(passage), {parts})") == part) for part in range(parts)]


def _runs(hit: np.ndarray) -> list[int]:
    """Starts and ends, in turn, of the runs of hit words."""
    return np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0])))).tolist()


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    size: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Benchmark passages in each row of ``docs``.

    Returns ``doc_id, text, n_words, runs, items``: ``runs`` holds the starts and
    ends, in turn, of the stretches of hit words (counted in words), ``items``
    the sorted ids of the items found.  Null and wordless texts have no words and
    no hits; repeated rows stay repeated; other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    checkpoint_root(spark)
    found = docs.select(
        F.col(id_col).alias("doc_id"), F.col("text").cast("binary").alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("runs"), F.array().cast("array<string>").alias("items"),
    )
    windows = benchmark_windows(benchmark, size).checkpoint()
    slices = _slices(windows, max_broadcast_windows)
    for piece in slices:
        shared = spark.sparkContext.broadcast({bytes(r["passage"]): r["items"] for r in piece.toLocalIterator()})

        def scan(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            known = WindowSet(shared.value)
            for batch in batches:
                counts, runs, items = [], [], []
                for text, earlier, owners in zip(batch["text"], batch["runs"], batch["items"]):
                    words = words_of(text)
                    hit, new = known.scan(words)
                    for start, end in zip(earlier[::2], earlier[1::2]):
                        hit[start:end] = True
                    counts.append(len(words))
                    runs.append(_runs(hit))
                    items.append(sorted(new.union(owners)))
                yield batch.assign(n_words=counts, runs=runs, items=items)

        found = found.mapInPandas(scan, found.schema)
        if len(slices) > 1:
            found = found.checkpoint()
            shared.destroy()
    return found.withColumn("text", F.col("text").cast("string"))


def contamination(found: DataFrame, words_per_hit: int = 20) -> DataFrame:
    """Verdict for each row of ``find_passages``: contaminated if one in ``words_per_hit`` words or more is hit."""
    hits = F.aggregate("runs", F.lit(0).cast("long"), lambda total, edge: edge - total)  # ends minus starts
    counted = found.withColumn("n_hit", hits).withColumn("n_items", F.size("items").cast("long"))
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words")))


def _cut(text: bytes | None, runs: list[int]) -> bytes | None:
    if text is None or not len(runs):
        return text
    folded, place, ends, kept = text.translate(_FOLD), 0, [], []
    for word in folded.split():
        place = folded.index(word, place)
        ends.append((place, place + len(word)))
        place += len(word)
    last = 0
    for first, after in zip(runs[::2], runs[1::2]):
        kept.append(text[last : ends[first][0]])
        last = ends[after - 1][1]
    return b"".join([*kept, text[last:]])


def remove_passages(found: DataFrame) -> DataFrame:
    """``(doc_id, text)`` with the hit stretches of every document cut out of its text."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": [_cut(t, r) for t, r in zip(batch["text"], batch["runs"])]})

    slim = found.select("doc_id", F.col("text").cast("binary").alias("text"), "runs")
    id_type = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInPandas(cut, f"doc_id {id_type}, text binary").withColumn("text", F.col("text").cast("string"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated rows.  Rows are matched by id and text, so repeated or missing ids do no harm."""
    found = contamination(find_passages(docs, benchmark)).where("contaminated")
    bad = found.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key"))
    return docs.join(bad, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_key")), "left_anti")
