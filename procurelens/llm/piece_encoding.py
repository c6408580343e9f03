"""Token ids of whole texts under a SentencePiece model, with the source bytes of every token, and back."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from procurelens.llm.piece_model import PieceModel


_ROWS = 500  # written at a time, since the tokens of a text take more room than the text


def encode(docs: DataFrame, model_file: str, spell: bool = False, id_col: str = "doc_id") -> DataFrame:
    """``doc_id, ids, bounds`` of every row's text, and ``decoded``, what the ids spell, if ``spell`` asks for it (or else null).

    ``ids`` holds the begin mark, the pieces and the end mark as little-endian 32-bit numbers.  ``bounds`` holds one such number
    more: token i stands for the bytes from number i to number i + 1 of the text in UTF-8, none for
    the marks.  Null and empty texts have the two marks only.  Repeated rows stay repeated, an
    empty table gives an empty one, and other columns are ignored.  Bytes that aren't UTF-8 are read as U+FFFD.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, library = PieceModel(shared.value), SentencePieceProcessor(model_proto=shared.value)
        marks = np.array([[model.begin], [model.end]], dtype="<u4")

        def row(text: bytes | None) -> tuple[bytes, bytes, str | None]:
            found, edges = model.encode((text or b"").decode(errors="replace"))
            ids = np.concatenate((marks[0], found, marks[1]))
            bounds = np.concatenate((edges[:1], edges, edges[-1:])).astype("<u4")
            return ids.tobytes(), bounds.tobytes(), library.decode(ids.tolist()) if spell else None

        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                part = batch.iloc[first : first + _ROWS]
                found = pd.DataFrame(map(row, part["text"]), columns=["ids", "bounds", "decoded"], dtype=object)
                yield found.assign(doc_id=part["doc_id"].to_numpy())

    slim = docs.select(F.col(id_col).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    id_type = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInPandas(tokens, f"doc_id {id_type}, ids binary, bounds binary, decoded string")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` spell; an earlier ``text`` is replaced, null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    @F.pandas_udf("string")
    def spelled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        library = SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            yield pd.Series([None if ids is None else library.decode(np.frombuffer(ids, dtype="<u4").tolist()) for ids in batch], dtype=object)

    return encoded.withColumn("text", spelled("ids"))
