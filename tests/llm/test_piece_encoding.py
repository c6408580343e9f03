import os
import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from procurelens.llm import piece_encoding
from procurelens.llm.piece_model import PieceModel

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["the", "house", " ", " ", "  ", "\n", "\t", "é", "é", "ñandú", "漢字", "한국", "\U0001f600", "\0", "<s>", "<0x41>", "▁", "ﬁ", "Ⅷ", "①", "　", "½", "ｶﾞ", "x" * 50, "ab" * 40, "0123", "...", "�", "​"]


def odd_texts(count, seed=1):
    rng = random.Random(seed)
    return ["", " ", "   ", "a ", " a", "▁", *("".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(count))]


def with_rules(name, **options):
    """The model's pieces behind other normalisation rules."""
    model = model_format.ModelProto.FromString(Path(MODEL).read_bytes())
    rules = sentencepiece.SentencePieceNormalizer(rule_name=name, **options).serialized_model_proto()
    model.normalizer_spec.CopyFrom(model_format.ModelProto.FromString(rules).normalizer_spec)
    return model.SerializeToString()


@pytest.mark.parametrize("rules", [
    None, ("nmt_nfkc", {"add_dummy_prefix": True, "remove_extra_whitespaces": True}),
    ("nmt_nfkc_cf", {"add_dummy_prefix": False, "remove_extra_whitespaces": False}),
    ("nfkc", {"add_dummy_prefix": True, "remove_extra_whitespaces": False}),
])
def test_ids_and_source_bytes_equal_the_library(rules):
    serialized = with_rules(rules[0], **rules[1]) if rules else Path(MODEL).read_bytes()
    model, library = PieceModel(serialized), sentencepiece.SentencePieceProcessor(model_proto=serialized)
    for text in odd_texts(400):
        ids, bounds = model.encode(text)
        expected = library.encode(text, return_type="proto").pieces
        assert ids.tolist() == [p.id for p in expected], text
        assert list(zip(bounds[:-1].tolist(), bounds[1:].tolist())) == [(p.begin, p.end) for p in expected], text


def test_other_models_are_refused():
    model = model_format.ModelProto.FromString(Path(MODEL).read_bytes())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    with pytest.raises(ValueError):
        PieceModel(model.SerializeToString())


def test_round_trip_of_odd_rows(spark):
    texts = [None, "word " * 100_000, "z" * 100_000, *odd_texts(50, seed=2)]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(1, texts[1], "x"), (None, "no id", None)]
    encoded = piece_encoding.encode(spark.createDataFrame(rows, "doc_id long, text string, ids string"), MODEL, spell=True)
    found = piece_encoding.decode(encoded, MODEL).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    given = {i: text or "" for i, text, _ in rows}
    assert sorted(r["doc_id"] or 0 for r in found) == sorted(i or 0 for i, _, _ in rows)
    for row in found:
        text = given[row["doc_id"]]
        assert row["decoded"] == row["text"] == text.replace("▁", " ")  # the model writes spaces that way
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(row["bounds"], "<u4")[-1] == len(text.encode())
    assert piece_encoding.decode(encoded.limit(0), MODEL).count() == 0
