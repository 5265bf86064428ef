"""Dialogues from each participant's view; the turns are made up for the test."""

from logweave.llm.dialogues import each_perspective

SCHEMA = "conv_id long, turn long, role string, text string, name string"


def test_every_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bo", "Hello"), (1, 3, None, None), (2, 0, "system", "x")]
    found = each_perspective(spark.createDataFrame([(*t, "z") for t in turns], SCHEMA)).orderBy("perspective", "turn").collect()
    assert len(found) == 12
    view = [r for r in found if r["perspective"] == "bo"]
    assert "".join(r["rendered"] for r in view) == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user name=unnamed\n<|im_end|>\n")
    assert [r["rendered"][r["mask_start"]:r["mask_start"] + r["mask_length"]] for r in view] == ["", "", "Hello<|im_end|>", ""]


def test_repeated_turns_and_empty_table(spark):
    turns = spark.createDataFrame([(None, 0, "ann", "Hi", "")] * 2, SCHEMA)
    assert each_perspective(turns).count() == 2
    assert each_perspective(turns.limit(0)).count() == 0
