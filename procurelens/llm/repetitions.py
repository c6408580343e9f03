"""Passages that a text says over and over: the runs of its word sequence.

A run is a stretch of words that repeats with some period at least twice and can't
be made longer.  Every run holds a Lyndon word as long as its period, under some
order of the words or under the reverse order.  The first phase of Baier's suffix
sorting, which groups suffixes from the greatest group to the least, leaves at each
place the longest Lyndon word that starts there.  Each is extended to both sides as
far as the text agrees with itself one period on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WIDTH = 4  # bytes of a word's number
RUN_TYPE = "array<struct<start: long, length: long, period: long>>"


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place of ``symbols``, which are numbered from 0 without gaps.

    Suffixes are grouped by their first symbol.  From the greatest group down, each
    suffix in front of members of the group grows by their word, once for each
    member, and moves to a new group just above its old one.
    """
    size, kinds = len(symbols), max(symbols, default=-1) + 1
    lengths = [1] * size
    left, right = list(range(-1, size)), [*range(1, size + 1), 0]  # neighbours among places whose group is still to come
    members: list[list[int]] = [[] for _ in range(kinds)]
    for place, symbol in enumerate(symbols):
        members[symbol].append(place)
    group_of, below, above = list(symbols), list(range(-1, kinds - 1)), list(range(1, kinds + 1))
    group = kinds - 1
    while group >= 0:
        own = [place for place in members[group] if group_of[place] == group]
        followers: dict[int, int] = {}
        for place in own:
            one, other = left[place], right[place]
            left[other], right[one] = one, other
            if one >= 0:
                followers[one] = followers.get(one, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for place, count in followers.items():
            moved.setdefault((count, group_of[place]), []).append(place)
        for count, old in sorted(moved, reverse=True):
            places = moved[count, old]
            longer, fresh = lengths[places[0]] + count * lengths[own[0]], len(members)
            for place in places:
                group_of[place], lengths[place] = fresh, longer
            members.append(places)
            below.append(old)
            above.append(above[old])
            below[above[old]] = above[old] = fresh
        group = below[group]
    return lengths


def _agreement(data: bytes, one: int, other: int) -> int:
    """How many words from ``one`` on equal those from ``other`` on, a later place."""
    same, step = 0, 8
    at = lambda place, count: data[_WIDTH * place : _WIDTH * (place + count)]
    while at(one + same, step) == at(other + same, step):
        same += step
        step *= 2
    while step > 1:
        step //= 2
        if at(one + same, step) == at(other + same, step):
            same += step
    return same


def _runs_of_part(numbers: np.ndarray, least: int) -> set[tuple[int, int, int]]:
    symbols = np.unique(numbers, return_inverse=True)[1].astype(np.uint32)
    size, forward, backward = len(symbols), symbols.tobytes(), symbols[::-1].tobytes()
    found = set()
    for order in (symbols, symbols.max() - symbols):
        reached: dict[int, int] = {}  # end of the latest stretch of each period
        for place, period in enumerate(lyndon_lengths(order.tolist())):
            if place + period <= reached.get(period, 0):
                continue
            end = place + period + _agreement(forward, place, place + period)
            start = place - _agreement(backward, size - place - period, size - place)
            reached[period] = end
            if end - start >= max(least, 2 * period):
                found.add((start, end - start, period))
    return found


def _parts(numbers: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Cuts a text at words that occur once: they lie in no run.  Parts under ``least`` words can't hold one.

    The parts are cut again in the same way while that at least halves them.
    """
    waiting = [(0, numbers)]
    while waiting:
        first, part = waiting.pop()
        places, counts = np.unique(part, return_inverse=True, return_counts=True)[1:]
        edges = np.flatnonzero(np.concatenate(([True], counts[places] == 1, [True])))
        for start, end in zip(edges[:-1].tolist(), (edges[1:] - 1).tolist()):
            if end - start >= least:
                piece = first + start, part[start:end]
                if 2 * (end - start) > len(part):
                    yield piece
                else:
                    waiting.append(piece)


def runs_of(words: list[bytes], min_words: int = 12) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``min_words`` words, by start, then period."""
    numbers: dict[bytes, int] = {}
    text = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.uint32)
    found = [(first + s, n, p) for first, part in _parts(text, min_words) for s, n, p in _runs_of_part(part, min_words)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with every run cut down to its first period."""
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [word for word, kept in zip(words, keep.tolist()) if kept] if runs else words


def find_repetitions(docs: DataFrame, min_words: int = 12, id_col: str = "doc_id") -> DataFrame:
    """``doc_id, runs, collapsed``: the runs of each row's text, and its words without their repeats, one space between them.

    Words are separated by ASCII white space.  ``runs`` holds ``start`` (word number), ``length`` and ``period`` by
    start, then period.  Null, empty and wordless texts have no runs and collapse to an
    empty text.  Repeated rows stay repeated, an empty table gives an empty one, and other columns are ignored.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs, texts = [], []
            for text in batch["text"]:
                words = (text or b"").split()
                found = runs_of(words, min_words)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                texts.append(b" ".join(collapsed(words, found)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "runs": runs, "collapsed": texts})

    slim = docs.select(F.col(id_col).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    id_type = slim.schema["doc_id"].dataType.simpleString()
    found = slim.mapInPandas(search, f"doc_id {id_type}, runs {RUN_TYPE}, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def summary(found: DataFrame) -> DataFrame:
    """One row for each of ``find_repetitions``: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of the smallest period.  ``exponent_milli`` is how
    often the longest run says its period, in thousandths.  Without runs these columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("finer"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.finer")).alias("period"), F.expr("1000 * longest.length div -longest.finer").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
