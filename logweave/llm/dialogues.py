"""Dialogues as training examples from the view of each participant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import table_path

NARRATOR = "system"
UNNAMED = "unnamed"


def each_perspective(turns: DataFrame) -> DataFrame:
    """Every dialogue once for each speaker, who then is the assistant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``.
    The result has one row per perspective and turn; a dialogue's text is its
    ``rendered`` parts in order of ``turn``.  ``role`` is ``assistant`` for the
    perspective's own turns and ``user`` for others, whose ``name`` tells them
    apart; ``system`` turns stay as they are and are nobody's perspective.
    Training counts the characters of ``rendered`` from ``mask_start`` on,
    ``mask_length`` of them: what the assistant says and its end mark, nothing
    of other turns.

    A null speaker is called ``unnamed``, a null text is empty, a repeated
    turn is rendered as often as it is given, and a dialogue with only
    ``system`` turns gives no rows.  Each dialogue's speakers are gathered, never
    its turns, so a dialogue of any length is spread over all tasks.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit(UNNAMED)).alias("speaker"),
                        F.coalesce("text", F.lit("")).alias("content"))
    speakers = said.where(F.col("speaker") != NARRATOR).select("conv_id", F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker") == F.col("perspective")
    role = F.when(own, "assistant").when(F.col("speaker") == NARRATOR, NARRATOR).otherwise("user")
    name = F.when(~own & (F.col("speaker") != NARRATOR), F.col("speaker"))
    head = F.concat(F.lit("<|im_start|>"), "role", F.coalesce(F.concat(F.lit(" name="), "name"), F.lit("")), F.lit("\n"))
    return said.join(speakers, said.conv_id.eqNullSafe(speakers.conv_id)).drop(speakers.conv_id) \
        .withColumns({"role": role, "name": name}).withColumn("head", head) \
        .select("conv_id", "perspective", "turn", "role", "name",
                F.concat("head", "content", F.lit("<|im_end|>\n")).alias("rendered"),
                F.length("head").cast("long").alias("mask_start"),
                F.when(F.col("role") == "assistant", F.length("content") + len("<|im_end|>")).otherwise(0)
                .cast("long").alias("mask_length"))


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render every conversation from the view of each participant."""
    return each_perspective(spark.read.parquet(table_path(tables_dir, "conversations")))
