"""Chat formatting that renders one training example (a view) for each participant in a dialogue.

In a participant's view, their own turns take the assistant role and contribute to the loss. All other participants
are rendered as named users:

    <|im_start|>user name=ada
    Shall we?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.llm.corpus import text_or_empty
from fareloom.llm.expressions import let, prefix_scan
from fareloom.operators.keyed import broadcast_if_small
from fareloom.operators.ordered import scan_groups, sort_groups, sum_before

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


def render_participant_views(
    turns: DataFrame, speaker_col: str = "role", part_chars: int = 65_536
) -> DataFrame:
    """Render each dialogue in ``turns`` (``conv_id``, ``turn``, ``text`` and ``speaker_col``) once per participant.

    Returns ``conv_id``, ``part``, ``assistant`` (the participant in the assistant role), ``n_turns``, ``text`` and
    ``loss_spans``: the end-exclusive code point ranges of the assistant's messages, including their end markers.
    Headers, other speakers and ``system`` (which is not a participant) are masked out.

    Dialogues are split at turn boundaries into parts of about ``part_chars`` characters, so that no row or task has
    to hold a very large dialogue. Part numbers increase from 0, and a turn is never split. Every part has a view for
    every participant in the dialogue, with empty ``loss_spans`` if they have no turns in it, so concatenating a
    participant's parts in order gives the full dialogue.

    Input rows are deduplicated. Ties on ``turn`` are broken by speaker, then by the MD5 of the text, and null turn
    numbers sort last. A null speaker becomes ``unknown``, null text is treated as empty, and null ids form a single
    dialogue. Turn markers inside texts and names are escaped by inserting a space. Empty input and dialogues without
    participants produce no views.
    """
    speaker = F.coalesce(F.col(speaker_col).cast("string"), F.lit(UNKNOWN_SPEAKER))
    sort_key = F.struct(
        F.isnull("turn").alias("last"),
        "turn",
        speaker.alias("speaker"),
        F.md5(text_or_empty()).alias("md5"),
    )
    size = F.length(text_or_empty()) + F.length(speaker) + len(TURN_START + TURN_END)
    keyed_turns = turns.select(
        F.struct("conv_id").alias("dialogue"),
        sort_key.alias("order"),
        size.alias("size"),
        text_or_empty(),
    )
    long_dialogue_turns = _get_long_dialogue_turns(keyed_turns, part_chars)
    parts = (
        keyed_turns.join(
            broadcast_if_small(_assign_overflow_parts(long_dialogue_turns, part_chars)),
            ["dialogue", "order"],
            "left",
        )
        .groupBy("dialogue", F.zeroifnull("part").alias("part"))
        .agg(F.sort_array(F.collect_set(F.struct("order", "text"))).alias("turns"))
    )
    views = _explode_participants(parts, long_dialogue_turns)
    views = views.withColumn(
        "messages",
        F.transform("turns", lambda turn: _format_message(turn, F.col("assistant"))),
    )
    rendered = F.transform(
        "messages", lambda message: F.concat(message.header, message.body, F.lit("\n"))
    )
    return views.select(
        "dialogue.conv_id",
        "part",
        "assistant",
        F.size("turns").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        _loss_spans(F.col("messages")).alias("loss_spans"),
    )


def _get_long_dialogue_turns(keyed_turns: DataFrame, part_chars: int) -> DataFrame:
    """Return the sorted ``order`` and ``size`` of each turn in dialogues longer than ``part_chars``.

    The text column is dropped before sorting to avoid shuffling it.
    """
    dialogue_sizes = keyed_turns.groupBy("dialogue").agg(F.sum("size").alias("size"))
    long_dialogues = broadcast_if_small(
        dialogue_sizes.filter(F.col("size") > part_chars).select("dialogue")
    )
    long_dialogue_turns = (
        keyed_turns.join(long_dialogues, "dialogue", "left_semi")
        .select("dialogue", "order", "size")
        .distinct()
    )
    return sort_groups(long_dialogue_turns, ["dialogue"], ["order"])


def _assign_overflow_parts(
    long_dialogue_turns: DataFrame, part_chars: int
) -> DataFrame:
    """Assign a ``part`` number to each turn that starts after the first part."""
    turn_offsets = scan_groups(
        long_dialogue_turns, ["dialogue"], before=sum_before("size")
    )
    parts = turn_offsets.select(
        "dialogue", "order", F.floor(F.col("before") / part_chars).alias("part")
    )
    return parts.filter(F.col("part") > 0)


def _explode_participants(
    parts: DataFrame, long_dialogue_turns: DataFrame
) -> DataFrame:
    """Explode each part into one row per dialogue participant, stored in ``assistant``.

    A short dialogue has a single part, so its participants are read directly from that part's turns.
    """
    speakers = long_dialogue_turns.select("dialogue", "order.speaker").distinct()
    joined = parts.join(broadcast_if_small(speakers), "dialogue", "left")
    speaker_names = F.when(F.isnull("speaker"), F.col("turns.order.speaker")).otherwise(
        F.array("speaker")
    )
    return joined.withColumn(
        "assistant", F.explode(F.array_except(speaker_names, F.lit([SYSTEM])))
    )


def _format_message(turn: Column, assistant: Column) -> Column:
    speaker = turn.order.speaker
    named_user = F.concat(
        F.lit("user name="),
        F.regexp_replace(_escape_special_tokens(speaker), r"\R", " "),
    )
    role = (
        F.when(speaker == assistant, "assistant")
        .when(speaker == SYSTEM, SYSTEM)
        .otherwise(named_user)
    )
    return F.struct(
        F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("header"),
        F.concat(_escape_special_tokens(turn.text), F.lit(TURN_END)).alias("body"),
        (speaker == assistant).alias("trained"),
    )


def _escape_special_tokens(text: Column) -> Column:
    return F.replace(text, F.lit("<|im_"), F.lit("< |im_"))


def _loss_spans(messages: Column) -> Column:
    def build_span(message: Column, end_of_line: Column) -> Column:
        end = end_of_line - 1
        return F.when(
            message.trained,
            F.struct((end - F.length(message.body)).alias("start"), end.alias("end")),
        )

    def build_spans(message_array: Column) -> Column:
        lengths = F.transform(
            message_array,
            lambda message: F.length(message.header) + F.length(message.body) + 1,
        )
        return F.array_compact(
            F.zip_with(message_array, prefix_scan(lengths), build_span)
        )

    return let(messages, build_spans)
