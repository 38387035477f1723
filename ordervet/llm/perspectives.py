"""Dialogues rendered once from each participant's point of view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordervet.llm.staging import splittable
from ordervet.sources.tables import table_path

SYSTEM = "system"
START, END = "<|im_start|>", "<|im_end|>\n"


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Render each dialogue for every participant, with that one as assistant.

    `turns` has `conv_id`, `turn`, `role` (who speaks) and `text`. For each
    participant other than `system`, the dialogue's turns come back with
    `perspective` (the participant), `speaker` (`assistant` for the
    participant's own turns, `system`, or `user name=...` for the others),
    `rendered` (the turn in chat markup) and the mask: `mask_start` and `mask_end`
    delimit the code points of `rendered` that a model is trained on, which are the
    participant's own words and the end mark. Both are 0 for other turns.

    A dialogue is its rows in order of `turn`; it is never gathered, so it can have
    any length. Repeated turns stay repeated. A turn without a speaker is that of a
    participant named `unknown`; null text is empty; turns without a `conv_id` form
    one dialogue. Dialogues with system turns only have no perspective.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    people = turns.where(F.col("role") != SYSTEM).groupBy("conv_id", "role").agg(F.lit(1).alias("one"))
    people = people.select(splittable("conv_id").alias("_conv"), F.col("role").alias("perspective"))
    own = F.col("role") == F.col("perspective")
    speaker = (F.when(own, "assistant").when(F.col("role") == SYSTEM, SYSTEM)
               .otherwise(F.concat(F.lit("user name="), F.col("role"))))
    head = F.concat(F.lit(START), F.col("speaker"), F.lit("\n"))
    rendered = F.concat(head, F.col("text"), F.lit(END))
    return (turns.join(people, F.col("conv_id").eqNullSafe(F.col("_conv")))
            .withColumn("speaker", speaker)
            .select("conv_id", "perspective", "turn", "speaker", rendered.alias("rendered"),
                    F.when(own, F.length(head)).otherwise(0).alias("mask_start"),
                    F.when(own, F.length(rendered) - 1).otherwise(0).alias("mask_end")))


def perspectives_job(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations from every participant's point of view."""
    return rotate_perspectives(spark.read.parquet(table_path(folder, "conversations")))
