"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fitting_sample(docs: DataFrame, label_col: str, per_label: int, max_chars: int) -> pd.DataFrame:
    """About ``per_label`` rows of each label with texts of up to ``max_chars`` characters.

    ``docs`` has ``doc_id``, ``text`` and the label.  Rows are chosen by a hash of
    their id, so the sample is the same on every run.  Only fitting is bounded in
    this way; models are applied to every whole text.
    """
    usable = docs.where(F.col("text").isNotNull() & F.col(label_col).isNotNull() & (F.length("text") <= max_chars))
    counts = {r[0]: r[1] for r in usable.groupBy(label_col).count().collect()}
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(2**53))
    chosen = F.lit(False)
    for label, count in counts.items():
        chosen |= (F.col(label_col) == label) & (drawn < per_label / count)
    return usable.where(chosen).toPandas().sort_values(["doc_id", "text"]).reset_index(drop=True)
