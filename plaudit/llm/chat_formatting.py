"""Render each conversation once per participant, with that participant as the assistant.

A three-person conversation therefore yields three training examples. In each, the other participants
are named users and only the assistant's messages contribute to the loss. The format is ChatML::

    <|im_start|>user name=ada
    Hello.<|im_end|>
    <|im_start|>assistant
    Good morning.<|im_end|>
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.arrays import total
from plaudit.llm.corpus import column
from plaudit.operators.scaling import (
    salted_join,
    with_column_computed_once,
    with_cumulative_aggregates,
)
from plaudit.session import materialize

START, END = "<|im_start|>", "<|im_end|>"


def _escape_turn_markers(text: Column) -> Column:
    """Insert a space into any ChatML marker in the text so it is not parsed as a turn boundary."""
    return F.regexp_replace(text, r"<(?=\|im_(?:start|end)\|>)", "< ")


def _explode_perspectives(turns: DataFrame, max_turns: int) -> DataFrame:
    """Return one row per ``conversation``, ``part`` and ``perspective``, with that part's sorted ``turns``."""
    order_cols = ["unnumbered", "turn", "speaker", "text"]
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(*order_cols, "narrates"))
    ).alias("turns")
    participant = F.when(~F.col("narrates"), F.col("speaker"))
    length_flags = turns.groupBy("conversation").agg(
        (F.count("*") > max_turns).alias("is_long")
    )
    long_conversations = materialize(length_flags.where("is_long"))
    flagged_turns = salted_join(turns, long_conversations, ["conversation"], "left")

    short_conversations = flagged_turns.where(F.col("is_long").isNull()).groupBy(
        "conversation"
    )
    short_conversations = short_conversations.agg(
        sorted_turns, F.collect_set(participant).alias("participants")
    )
    single_part = F.lit(0).cast("long").alias("part")
    perspectives = short_conversations.select(
        "conversation",
        single_part,
        "turns",
        F.explode("participants").alias("perspective"),
    )
    if not long_conversations.count():
        return perspectives

    # Collapse duplicate rows into counts before the prefix sum and explode them afterwards, so its ordering has no ties.
    turn_counts = flagged_turns.where("is_long").groupBy(turns.columns).count()
    numbered_turns = with_cumulative_aggregates(
        turn_counts, ["conversation"], order_cols, sums={"before": F.col("count")}
    )
    positions = F.explode(
        F.sequence("before", F.col("before") + F.col("count") - 1)
    ).alias("position")
    part = F.floor(F.col("position") / max_turns).alias("part")
    parts = (
        numbered_turns.select("*", positions)
        .groupBy("conversation", part)
        .agg(sorted_turns)
    )
    participants = (
        numbered_turns.select("conversation", participant.alias("perspective"))
        .dropna(subset="perspective")
        .distinct()
    )
    return perspectives.unionByName(
        salted_join(parts, materialize(participants), ["conversation"])
    )


def rotate_perspectives(
    conversations: DataFrame,
    speaker: Column | str = "role",
    system_speakers: Sequence[str] = ("system",),
    max_turns: int = 512,
) -> DataFrame:
    """Render ``conversations`` (``conv_id``, ``turn``, ``text`` and a speaker) from each participant's perspective.

    Every speaker is a participant except ``system_speakers``, whose turns keep the system role. Returns
    ``conv_id``, ``perspective`` (the participant), ``part``, ``n_turns``, the rendered ``text``,
    ``loss_spans`` and their total length ``n_loss_chars``. Each span has a ``start`` and an exclusive
    ``end``, as zero-based code point offsets, and covers one of the participant's messages including
    its end marker.

    Conversations longer than ``max_turns`` are numbered with a distributed prefix sum and split into
    parts of up to ``max_turns`` turns. Parts are numbered from 0, and concatenating a perspective's
    parts gives the full conversation.

    Turns are ordered by ``turn``, nulls last, with ties broken by speaker and then text. Duplicate rows
    are kept as repeated turns. Null text becomes an empty message, and text is never truncated. A null
    speaker is rendered as an unnamed user and is not a participant. Rows with a null ``conv_id`` form
    one conversation. Markers inside messages and names are escaped, and whitespace in names is replaced
    with ``_``. Other columns are ignored. Empty input and conversations without participants produce
    no rows.
    """
    speaker = column(speaker).cast("string")
    turns = conversations.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        speaker.alias("speaker"),
        _escape_turn_markers(F.coalesce("text", F.lit(""))).alias("text"),
        F.coalesce(speaker.isin(*system_speakers), F.lit(False)).alias("narrates"),
    )

    def render_turn(turn: Column) -> Column:
        is_assistant = turn["speaker"].eqNullSafe(F.col("perspective"))
        user_role = F.concat_ws(
            " name=",
            F.lit("user"),
            F.regexp_replace(_escape_turn_markers(turn["speaker"]), r"(?U)\s", "_"),
        )
        role = (
            F.when(is_assistant, "assistant")
            .when(turn["narrates"], "system")
            .otherwise(user_role)
        )
        message = F.concat(
            F.lit(START), role, F.lit("\n"), turn["text"], F.lit(f"{END}\n")
        )
        return F.struct(
            message.alias("text"),
            F.when(is_assistant, F.length(turn["text"]) + len(END)).alias("loss"),
        )

    def build_loss_span(loss_length: Column, index: Column) -> Column:
        end = total(F.slice("lengths", 1, index + 1)) - 1
        return F.when(
            loss_length.isNotNull(),
            F.struct((end - loss_length).alias("start"), end.alias("end")),
        )

    rendered = with_column_computed_once(
        _explode_perspectives(turns, max_turns),
        "messages",
        F.transform("turns", render_turn),
    )
    rendered = with_column_computed_once(
        rendered, "lengths", F.transform("messages.text", lambda text: F.length(text))
    )
    return rendered.select(
        "conversation.conv_id",
        "perspective",
        "part",
        F.size("messages").cast("long").alias("n_turns"),
        F.array_join("messages.text", "").alias("text"),
        F.array_compact(F.transform("messages.loss", build_loss_span)).alias(
            "loss_spans"
        ),
        total(F.array_compact("messages.loss")).alias("n_loss_chars"),
    )
