"""Near-duplicate documents by SimHash fingerprints of word shingles.

The search for fingerprints at most ``max_distance`` bits apart runs in two steps:

1. A fingerprint is cut into 22 segments of three bits and mapped to the number
   of set bits in each.  The Manhattan distance of two such count vectors never
   exceeds the Hamming distance of the fingerprints, so only fingerprints that
   are close on this grid can be near.  A range join on the grid (each
   fingerprint visits its own cell and those one step away; near vectors meet
   in the cell between them) leaves the few fingerprints that have company.
2. Those are verified bit by bit in the same way: two fingerprints differ in at
   most two bits exactly when some 64-bit value is within one bit of both.

Neither step lists pairs, so thousands of near copies cost no more rows than
thousands of unrelated documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.llm.components import connected_components
from procurelens.session import checkpoint_root

SHINGLE_SEED = 42
_SEGMENTS = range(22)
_LOWEST_BITS = sum(1 << 3 * i for i in _SEGMENTS) - (1 << 64)  # as a signed long
_TOP_BIT = -(1 << 63)
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; 0 for a text without words.

    A-Z are lower-cased, words are separated by ASCII white space, and every
    occurrence of a shingle counts.  A bit is set if it is set in more than half
    of the shingles' XXH64 values.  A text shorter than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, runs, _CHUNK):
        part = words[start : start + _CHUNK + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SHINGLE_SEED) for s in shingles], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > runs, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; a null text has no words."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = [fingerprint(text, shingle_words) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": np.array(values, dtype=np.int64)})

    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    id_type = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInPandas(hashed, f"doc_id {id_type}, fingerprint long")


def _bit_counts(value: Column) -> Column:
    """Set bits of each three-bit segment, kept in the segment's own three bits."""
    ones = F.lit(_LOWEST_BITS)
    shifted = [value if i == 0 else F.shiftrightunsigned(value, i) for i in range(3)]
    return shifted[0].bitwiseAND(ones) + shifted[1].bitwiseAND(ones) + shifted[2].bitwiseAND(ones)


def _cells_around(cell: Column) -> Column:
    """A grid cell and those that differ by one in one segment's count."""
    near = [cell, cell.bitwiseXOR(F.lit(_TOP_BIT))]  # the last segment has one bit
    for i in _SEGMENTS[:-1]:
        count, step = F.shiftrightunsigned(cell, 3 * i).bitwiseAND(F.lit(7)), F.lit(1 << 3 * i)
        near += [F.when(count < 3, cell + step), F.when(count > 0, cell - step)]
    return F.array_compact(F.array(*near))


def _values_around(value: Column) -> Column:
    """A 64-bit value and those that differ from it in one bit."""
    return F.array(value, *(value.bitwiseXOR(F.lit(1 << i if i < 63 else _TOP_BIT)) for i in range(64)))


def _spread(points: DataFrame, around: Callable[[Column], Column], steps: int) -> DataFrame:
    for step in range(steps):
        points = points.select("fingerprint", F.explode(around(F.col("point"))).alias("point"))
        points = points.distinct() if step else points
    return points


def near_links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the fingerprints at most ``max_distance`` bits apart.

    ``distinct`` has one row per ``fingerprint``.  Of several fingerprints around
    one value, each is linked to the smallest, which is near them all.
    ``max_distance`` must be even: values are reached in half as many steps from
    either side, and each two bits more multiply the rows by about 40 to 60.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be an even number of bits")
    steps = max_distance // 2
    meeting = Window.partitionBy("point")
    cells = _spread(distinct.select("fingerprint", _bit_counts(F.col("fingerprint")).alias("point")), _cells_around, steps)
    lowest, highest = F.min("fingerprint").over(meeting), F.max("fingerprint").over(meeting)
    company = cells.select("fingerprint", (lowest != highest).alias("met")).where("met").select("fingerprint").distinct()
    values = _spread(company.select("fingerprint", F.col("fingerprint").alias("point")), _values_around, steps)
    links = values.select(F.col("fingerprint").alias("a"), F.min("fingerprint").over(meeting).alias("b"))
    return links.where("a <> b").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints at most ``max_distance`` bits apart.  Texts without words share
    fingerprint 0 and are linked like any other; rows with a null id take part,
    but never name a group (a group of such rows only has a null
    ``component_id``).  Repeated rows stay repeated, an empty table gives an
    empty result, and other columns of ``docs`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(near_links(classes.select("fingerprint"), max_distance))
    rooted = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with only the row of the smallest ``doc_id`` of each near-duplicate group.

    One of several rows with that id stays; rows without an id name no group and all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))
