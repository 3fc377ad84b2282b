"""Chat rendering from every participant's point of view.

A dialogue of several speakers becomes one training text for each of them: that
speaker's turns are written as the assistant's, the others' as turns of named
users. The loss mask marks the characters the model is to learn, those of the
chosen speaker. Everything runs as built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def without_marks(value: Column) -> Column:
    """The text with its turn marks broken up by a backslash, so that they open or close no turn."""
    return F.regexp_replace(value, r"<\|(im_start|im_end)\|>", r"<\\|$1|>")


def rotate(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
           speaker: str = "role", text: str = "text", instructions: Sequence[str] = ("system",),
           turns_per_part: int = 1000) -> DataFrame:
    """One row per conversation, participant and part: the rendered text and its mask.

    * ``rendered`` holds the turns in order; ``mask`` lists the ``start`` and ``end``
      offsets (in characters) of what the participant said, with its closing mark.
    * Speakers in ``instructions`` keep their role in every rendering and get none
      of their own. A conversation without other speakers gives no row.
    * Parts hold ``turns_per_part`` turn numbers each, so that a conversation of any
      length stays in rows of bounded size; joined in order they are the dialogue.
    * A null speaker is the user ``unknown``, a null text is empty, and a null
      turn number comes first. Rows that repeat exactly count once.
    * Marks that occur in a text or a name are broken up with a backslash.
    """
    said = F.coalesce(F.col(text), F.lit(""))
    name = F.coalesce(F.col(speaker).cast("string"), F.lit("unknown"))
    rows = turns.select(
        F.col(conversation).alias("c"), F.col(turn).alias("t"), name.alias("who"),
        without_marks(said).alias("said")).distinct() \
        .withColumn("part", F.coalesce(F.floor(F.col("t") / turns_per_part), F.lit(0)))

    views = rows.filter(~F.col("who").isin(list(instructions))) \
        .select(F.col("c").alias("vc"), F.col("who").alias("view")).distinct()
    rows = rows.join(views, F.col("c").eqNullSafe(F.col("vc"))).drop("vc")

    own = F.col("who") == F.col("view")
    # Names may hold no line break: the first line of a turn is its header.
    tag = without_marks(F.regexp_replace("who", r"[\r\n]+", " "))
    header = F.when(own, F.lit("assistant")) \
        .when(F.col("who").isin(list(instructions)), tag) \
        .otherwise(F.concat(F.lit("user name="), tag))
    head = F.concat(F.lit(START), header, F.lit("\n"))
    rows = rows.select("c", "view", "part", "t", "who", "said", own.alias("own"),
                       head.alias("head"),
                       F.concat(head, "said", F.lit(END + "\n")).alias("piece"))
    before = Window.partitionBy("c", "view", "part").orderBy("t", "who", "said") \
        .rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0))
    rows = rows.withColumn("at", begin)
    span = F.struct((F.col("at") + F.length("head")).alias("start"),
                    (F.col("at") + F.length("piece") - 1).alias("end"))
    parts = rows.groupBy("c", "view", "part").agg(
        F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("pieces"),
        F.array_sort(F.collect_list(F.when(F.col("own"), span))).alias("mask"),
        F.count(F.lit(1)).alias("n_turns"))
    return parts.select(
        F.col("c").alias(conversation), F.col("view").alias("participant"), "part", "n_turns",
        F.array_join(F.col("pieces.piece"), "").alias("rendered"), "mask")


def rotate_query(spark: SparkSession, folder: str) -> DataFrame:
    """Render every dialogue of the folder's ``conversations`` for each participant."""
    return rotate(spark.read.parquet(f"{folder}/conversations.parquet"))
