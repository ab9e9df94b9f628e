"""Format preference pairs for training.

A chosen and a rejected conversation share their first turns.  The shared turns
are rendered once as the prompt.  Each side's remaining turns are its completion,
with the stretches marked that count for the loss: what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rendered(turns: Column) -> Column:
    """Turns as one text: role marker, text and end marker for each."""
    return F.array_join(F.transform(turns, render_turn), "")


def render_turn(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("<|end|>\n"))


def loss_spans(turns: Column) -> Column:
    """Character ranges (start, end) of assistant texts, end markers included, in the rendered turns."""
    none = F.array().cast("array<struct<start:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(render_turn(turn))
        opens = state["at"] + F.length(turn["role"]) + 5
        span = F.struct(opens.alias("start"), (end - 1).alias("end"))
        spans = F.when(turn["role"] == "assistant", F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, step, lambda state: state["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One training row per preference pair.

    ``turns`` has pair_id, side (``chosen`` or ``rejected``), turn, role and text,
    in any order.  Returns pair_id, n_shared (turns of the common prefix), prompt,
    and per side the completion and the spans of it that count for the loss.

    NULL roles and texts count as empty.  Where one side is missing, or is itself the
    common prefix, its completion is empty.  Turns with equal numbers are
    ordered by role and text.  Rows without pair_id form one pair; other sides are
    ignored.
    """
    turn = F.struct(
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )

    def side(name: str) -> Column:
        ordered = F.sort_array(F.collect_list(F.when(F.col("side") == name, turn)))
        return F.transform(ordered, lambda own: F.struct(own["role"].alias("role"), own["text"].alias("text")))

    pairs = turns.groupBy("pair_id").agg(side("chosen").alias("chosen"), side("rejected").alias("rejected"))
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b)), F.lit(False))
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int")

    def rest(name: str) -> Column:
        return F.slice(name, F.col("n_shared") + 1, F.size(name))

    return (
        pairs.withColumn("n_shared", shared)
        .select(
            "pair_id",
            "n_shared",
            rendered(F.slice("chosen", F.lit(1), F.col("n_shared"))).alias("prompt"),
            rest("chosen").alias("_chosen"),
            rest("rejected").alias("_rejected"),
        )
        .select(
            "pair_id",
            "n_shared",
            "prompt",
            rendered(F.col("_chosen")).alias("chosen_completion"),
            loss_spans(F.col("_chosen")).alias("chosen_loss_spans"),
            rendered(F.col("_rejected")).alias("rejected_completion"),
            loss_spans(F.col("_rejected")).alias("rejected_loss_spans"),
        )
    )
