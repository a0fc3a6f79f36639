"""Preference pairs for training: one shared prompt and two masked completions.

Two conversations with the same id, one chosen and one rejected, usually start alike. The
turns before the first difference are the prompt, rendered once; what follows in each is its
completion. Only assistant turns of a completion are learnt from.

The result has one row per rendered turn, so a conversation of any length stays spread out.
Joining the ``text`` of a part in ``turn`` order gives the prompt or completion; spans of
``learn_from`` to ``learn_to`` mark the characters of a turn that count in the loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAD, TAIL = "<|im_start|>", "<|im_end|>\n"
LAST = 2**63 - 1


def _turns(df: DataFrame, side: str) -> DataFrame:
    return df.select(F.col("conv_id"), F.coalesce(F.col("turn").cast("long"), F.lit(LAST)).alias("turn"),
                     F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("said"),
                     F.lit(side).alias("side")).distinct()


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Turns of both sides as (conv_id, part, turn, role, text, learn_from, learn_to).

    ``part`` is ``prompt``, ``chosen`` or ``rejected``. Inputs have conv_id, turn, role and
    text; other columns are ignored. Repeated rows count once; several different rows of one
    turn all stay, ordered by role and text, and the turn is shared only if all are. A null
    turn comes last, a null role or text is empty. An id with one side only gives that side
    as a completion without a prompt. Rows with a null conv_id belong to no pair and stay out.
    """
    turns = _turns(chosen, "chosen").unionByName(_turns(rejected, "rejected")).filter("conv_id IS NOT NULL")
    sign = F.when(F.col("side") == "chosen", F.lit(1)).otherwise(F.lit(-1))
    # A turn is shared when each of its rows is on both sides.
    odd_rows = turns.groupBy("conv_id", "turn", "role", "said").agg(F.sum(sign).alias("balance")).filter("balance <> 0")
    splits = odd_rows.groupBy("conv_id").agg(F.min("turn").alias("split"))
    placed = turns.join(splits, "conv_id", "left")
    # Conversations without any difference have no split.
    shared = F.col("split").isNull() | (F.col("turn") < F.col("split"))
    head = F.concat(F.lit(HEAD), "role", F.lit("\n"))
    learnt = ~F.col("_shared") & (F.lower("role") == "assistant")
    return (placed.withColumn("_shared", shared).filter("NOT _shared OR side = 'chosen'")
            .select("conv_id", F.when(F.col("_shared"), "prompt").otherwise(F.col("side")).alias("part"), "turn", "role",
                    F.concat(head, "said", F.lit(TAIL)).alias("text"),
                    F.when(learnt, F.length(head)).alias("learn_from"),
                    F.when(learnt, F.length(F.concat(head, "said", F.lit(TAIL))) - 1).alias("learn_to")))
