"""Piece ids, decoding and source spans against the sentencepiece library."""

import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_file
from sentencepiece import sentencepiece_pb2 as result_file

from logweave.llm.pieces import PieceEncoder, encode_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts(seed: int, count: int) -> list[str]:
    """Made-up strings of letters, digits, spaces, marks and odd characters."""
    draw = random.Random(seed)
    letters = "aaeinorstlhTH    \n\t'3½éßÅÅΣ漢🙂!?.<|>\x1c\x85▁ ﬁｶﾞ①　​"
    return ["".join(draw.choice(letters) for _ in range(draw.randint(0, 60))) for _ in range(count)]


def with_rules(rule: str, squeeze: bool, prefix: bool) -> bytes:
    """The model file with another character map and treatment of spaces."""
    model = model_file.ModelProto()
    with open(FILE, "rb") as file:
        model.ParseFromString(file.read())
    if rule:
        normalizer = sentencepiece.SentencePieceNormalizer(rule_name=rule)
        model.normalizer_spec.ParseFromString(normalizer.serialized_normalizer_spec())
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    model.normalizer_spec.add_dummy_prefix = prefix
    model.normalizer_spec.escape_whitespaces = True
    return model.SerializeToString()


@pytest.mark.parametrize("rule, squeeze, prefix", [("", False, True), ("", False, False), ("nmt_nfkc", False, True),
                                                   ("nfkc_cf", False, False), ("nmt_nfkc", True, True), ("", True, True)])
def test_ids_spans_and_decoding_equal_the_library(rule, squeeze, prefix):
    content = with_rules(rule, squeeze, prefix)
    own, library = PieceEncoder(content), sentencepiece.SentencePieceProcessor(model_proto=content)
    made = [*texts(3, 1500), "", " ", "   ", "a  b ", "ab" * 4000]
    for text, (ids, bounds) in zip(made, own.encode(made)):
        wanted = library.encode(text, add_eos=True)
        assert ids.tolist() == wanted, text
        assert own.decode(ids.tolist()) == library.decode(wanted), text
        spans = result_file.SentencePieceText()
        spans.ParseFromString(library.encode(text, out_type="serialized_proto"))
        ends = [p.end for p in spans.pieces]
        assert bounds.tolist()[1:-1] == ends, text


def test_spans_lead_back_to_the_text(spark):
    rows = [(i, t, "old", "kept") for i, t in enumerate([*texts(4, 100), None, "", "same", "same"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, lang string")
    found = encode_pieces(docs, FILE).collect()
    assert len(found) == len(rows)
    for row in found:
        text = (rows[row["doc_id"]][1] or "").encode()
        assert row["lang"] == "kept" and row["ids"][-1] == 2 and len(row["bounds"]) == len(row["ids"]) + 1
        assert b"".join(text[a:b] for a, b in zip(row["bounds"], row["bounds"][1:])) == text


def test_empty_table(spark):
    found = encode_pieces(spark.createDataFrame([], "doc_id long, text string"), FILE)
    assert found.columns == ["doc_id", "ids", "bounds", "decoded"] and found.count() == 0
