"""Token ids against the tokenizers library."""

import os
import random
import struct

from tokenizers import Tokenizer

from logweave.llm.bpe import encode_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_decoding_equal_the_library(spark):
    draw = random.Random(3)
    letters = "aaeinorstlhTHS  \n'3½éßÅÅΣσİ漢🙂!?.<|>\x1c\x85"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 60))) for _ in range(800)]
    texts += ["", None, "Don't STOP<|endoftext|>now", "the " * 5000, "a" * 3000, "same", "same"]
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    found = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"), FILE).collect()
    library = Tokenizer.from_file(FILE)
    assert len(found) == len(rows)
    for row in found:
        wanted = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(row['ids']) // 4}I", row["ids"])) == wanted
        assert row["decoded"] == library.decode(wanted, skip_special_tokens=False)


def test_other_columns_pass_and_empty_tables_work(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    found = encode_texts(docs, FILE)
    assert found.columns == ["doc_id", "lang", "ids", "decoded"] and found.count() == 0
