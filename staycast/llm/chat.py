"""Render multi-party conversations as chat training examples from each participant's perspective.

Uses only built-in DataFrame functions. The text column is shuffled once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.operators.sizing import attach

UNKNOWN_SPEAKER = "unknown"
_NULL_TURN_SENTINEL = 2**63 - 1
_PART_KEY = ["conversation", "part", "slice"]


@dataclass(frozen=True)
class ChatTemplate:
    """Start and end markers that delimit each message. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defuse(self, text: Column) -> Column:
        """Escape markers in ``text`` by inserting a space, to prevent message injection."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def render_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    system_speakers: Sequence[str] = ("system",),
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
) -> DataFrame:
    """Render each conversation with each participant as assistant and the others as named users.

    ``turns`` must have ``conv_id``, ``turn``, ``text`` and the ``speaker_col`` column. Returns
    ``conv_id``, ``participant``, ``part``, ``slice``, ``n_turns``, the rendered ``text``, and two
    masks. ``turn_mask`` flags the participant's own turns. ``loss_spans`` covers their content and
    end marker as zero-based, end-exclusive code-point ranges of ``text``.

    A conversation yields one row per participant unless it is too large for one task. In that case
    it is split into parts of ``turns_per_part`` turn numbers, and parts skewed by duplicate turn
    numbers are split further into slices. Concatenating the texts in ``part`` and ``slice`` order
    reconstructs the full conversation.

    Turns from ``system_speakers`` are rendered as system messages, and a null or blank speaker as a
    user named "unknown"; neither is a participant. Null text is treated as empty. Null turn numbers
    sort last, ties are broken by a hash of speaker and text, and duplicate rows are rendered once.
    Rows with a null ``conv_id`` form a single conversation.
    """
    speaker_name = F.nullif(F.trim(speaker_col), F.lit(""))
    turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_NULL_TURN_SENTINEL)).alias(
            "turn"
        ),
        speaker_name.alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("tie", F.shiftrightunsigned(F.xxhash64("speaker", "text"), 32))
    turns = _assign_parts(turns, turns_per_part)

    participants = turns.select(
        "conversation", F.col("speaker").alias("participant")
    ).dropna()
    participants = participants.filter(
        ~F.col("participant").isin(*system_speakers)
    ).distinct()
    perspectives = (
        turns.select(*_PART_KEY).distinct().join(participants, "conversation")
    )
    sorted_turns = F.array_sort(
        F.collect_set(F.struct("turn", "tie", "speaker", "text"))
    )
    parts = turns.groupBy(*_PART_KEY).agg(sorted_turns.alias("turns"))

    messages = F.transform(
        "turns", lambda turn: _render_message(turn, system_speakers, template)
    )
    return (
        parts.join(perspectives, _PART_KEY)
        .withColumn("messages", messages)
        .select(
            "conversation.conv_id",
            "participant",
            "part",
            "slice",
            F.size("messages").alias("n_turns"),
            F.array_join("messages.text", "").alias("text"),
            F.col("messages.own").alias("turn_mask"),
            _loss_spans(F.col("messages")).alias("loss_spans"),
        )
    )


def _assign_parts(turns: DataFrame, part_size: int) -> DataFrame:
    """Add the ``part`` (lower bound of the part's turn number range) and ``slice`` columns."""
    block_start = F.col("turn") - F.pmod("turn", F.lit(part_size))
    skewed_turns = (
        turns.groupBy("conversation", "turn")
        .count()
        .withColumn(
            "in_block",
            F.sum("count").over(Window.partitionBy("conversation", block_start)),
        )
        .filter(F.col("in_block") > 2 * part_size)
        .select(
            "conversation", "turn", F.ceil(F.col("count") / part_size).alias("slices")
        )
    )
    return attach(turns, skewed_turns, ["conversation", "turn"], "left").withColumns(
        {
            "part": F.when(F.isnull("slices"), block_start).otherwise(F.col("turn")),
            "slice": F.shiftright(F.col("tie") * F.coalesce("slices", F.lit(0)), 32),
        }
    )


def _render_message(
    turn: Column, system_speakers: Sequence[str], template: ChatTemplate
) -> Column:
    """Render a turn as a struct of ``text``, ``header`` length and ``own`` (is assistant turn)."""
    is_assistant = turn["speaker"].eqNullSafe(F.col("participant"))
    speaker_name = template.defuse(F.coalesce(turn["speaker"], F.lit(UNKNOWN_SPEAKER)))
    role = (
        F.when(is_assistant, "assistant")
        .when(turn["speaker"].isin(*system_speakers), "system")
        .otherwise(
            F.concat(F.lit("user name="), F.regexp_replace(speaker_name, r"\s+", "_"))
        )
    )
    header = F.concat(F.lit(template.start), role, F.lit("\n"))
    text = F.concat(header, template.defuse(turn["text"]), F.lit(template.end + "\n"))
    return F.struct(
        text.alias("text"), F.length(header).alias("header"), is_assistant.alias("own")
    )


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["offset"] + message["header"]
        end = acc["offset"] + F.length(message["text"])
        span = F.struct(start.alias("start"), (end - 1).alias("end"))
        spans = F.when(message["own"], F.array_append(acc["spans"], span))
        return F.struct(
            end.alias("offset"), spans.otherwise(acc["spans"]).alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial = F.struct(F.lit(0).alias("offset"), empty_spans.alias("spans"))
    return F.aggregate(messages, initial, accumulate_spans, lambda acc: acc["spans"])
