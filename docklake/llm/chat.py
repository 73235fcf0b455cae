"""Chat formatting with perspective rotation: each conversation yields one training example per participant.

In each example, the participant's turns get the assistant role and count towards the loss, while other speakers become
named users. Rows are processed with built-in Spark functions only, and the text is shuffled once.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count_distinct,
    explode,
    floor,
    format_string,
    length,
    lit,
    md5,
    pmod,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_subtract,
    when,
)

from docklake.operators.skew import lookup_join, materialize_lookup
from docklake.scratch import materialize

SYSTEM = "system"
TURNS_PER_PART = 1024


class ChatTemplate(NamedTuple):
    """Role headers and turn delimiters. Defaults to ChatML; ``%s`` is a placeholder for the user's name."""

    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name=%s\n"
    system: str = "<|im_start|>system\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    unknown_name: str = "unknown"


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation once per participant from ``conv_id``, ``turn``, ``text`` and ``speaker_col``.

    Returns ``conv_id``, ``perspective`` (the participant), ``first_turn``, ``tie_part``, ``n_turns``, ``text`` and
    the loss mask ``loss_spans``. Each span is a zero-based, half-open ``[start, end)`` range of code points covering
    the text and end-of-turn marker of one of the participant's turns. Spans are computed from lengths, so markers
    embedded in the text do not affect them.

    To bound task memory, each row covers a range of ``turns_per_part`` turn numbers. If a range still has too many
    rows, the rows for each turn number are split into further parts. Sort a participant's rows by ``first_turn``
    (nulls last) and ``tie_part`` to reconstruct the full conversation.

    `SYSTEM` turns keep their role, and a null speaker becomes a user with an unknown name. Neither is a participant,
    so a conversation with only such turns produces no rows. Null text is treated as empty, null ids are grouped into
    one conversation, and null turn numbers sort last. Ties on turn number are broken by a digest of speaker and text,
    and duplicate rows are dropped. Other columns are ignored.
    """
    speaker = col(speaker_col)
    text = coalesce("text", lit(""))
    turn = col("turn").cast("long")
    digest = md5(concat_ws("\n", speaker, text))
    entries_df = turns.select(
        struct("conv_id").alias("conversation"),
        struct(
            try_subtract(turn, pmod(turn, lit(turns_per_part))).alias("start")
        ).alias("stretch"),
        struct(
            turn.alias("turn"),
            digest.alias("digest"),
            speaker.alias("speaker"),
            text.alias("text"),
        ).alias("entry"),
    )
    distinct_turns = count_distinct(struct("entry.turn", "entry.digest"))
    turn_ranges_df = entries_df.groupBy("conversation", "stretch").agg(
        ceil(distinct_turns / turns_per_part).alias("parts")
    )
    turn_ranges_df = materialize(turn_ranges_df, "stretches")

    # A single-part conversation already contains all its speakers. Only the few multi-part ones need a lookup.
    multipart_df = (
        turn_ranges_df.groupBy("conversation")
        .agg(F.sum("parts").alias("parts"))
        .filter("parts > 1")
        .drop("parts")
    )
    speakers_df = turns.filter(speaker != SYSTEM).select(
        struct("conv_id").alias("conversation"), speaker.alias("listed")
    )
    participants_df = materialize_lookup(
        lookup_join(
            speakers_df, materialize_lookup(multipart_df), ["conversation"]
        ).distinct()
    )
    part_speakers = array_distinct(
        F.filter("entries.speaker", lambda name: name != SYSTEM)
    )
    participants = when(col("listed").isNull(), part_speakers).otherwise(
        array("listed")
    )
    parts_df = lookup_join(
        _parts(entries_df, turn_ranges_df), participants_df, ["conversation"], "left"
    )
    return _render_examples(
        parts_df.withColumn("perspective", explode(participants)), template
    )


def _parts(entries_df: DataFrame, turn_ranges_df: DataFrame) -> DataFrame:
    """Collect the sorted ``entries`` of each part, splitting oversized turn ranges by turn number and digest range."""
    joined_df = lookup_join(
        entries_df,
        materialize_lookup(turn_ranges_df.filter("parts > 1")),
        ["conversation", "stretch"],
        "left",
    )
    digest_fraction = conv(substring("entry.digest", 1, 8), 16, 10).cast("long") / 2**32
    return joined_df.groupBy(
        "conversation",
        "stretch",
        when(col("parts").isNotNull(), col("entry.turn")).alias("tied_turn"),
        coalesce(floor(digest_fraction * col("parts")), lit(0)).alias("tie_part"),
    ).agg(sort_array(collect_set("entry")).alias("entries"))


def _render_examples(examples: DataFrame, template: ChatTemplate) -> DataFrame:
    def format_message(entry: Column) -> Column:
        is_assistant = entry.speaker.eqNullSafe(col("perspective"))
        display_name = coalesce(
            regexp_replace(entry.speaker, r"\s", "_"), lit(template.unknown_name)
        )
        header = when(is_assistant, template.assistant).when(
            entry.speaker == SYSTEM, template.system
        )
        return struct(
            is_assistant.alias("own"),
            header.otherwise(format_string(template.user, display_name)).alias(
                "header"
            ),
            concat(entry.text, lit(template.end_of_turn)).alias("body"),
        )

    def accumulate_loss_spans(state: Column, message: Column) -> Column:
        start = state.length + length(message.header)
        end = start + length(message.body)
        spans = when(
            message.own,
            array_append(state.spans, struct(start.alias("start"), end.alias("end"))),
        )
        return struct(
            (end + len(template.after_turn)).alias("length"),
            spans.otherwise(state.spans).alias("spans"),
        )

    initial_state = struct(lit(0), array()).cast(
        "struct<length: long, spans: array<struct<start: long, end: long>>>"
    )
    rendered_messages = transform(
        "messages",
        lambda message: concat(message.header, message.body, lit(template.after_turn)),
    )
    return examples.withColumn("messages", transform("entries", format_message)).select(
        "conversation.conv_id",
        "perspective",
        col("entries")[0].turn.alias("first_turn"),
        "tie_part",
        size("entries").cast("long").alias("n_turns"),
        array_join(rendered_messages, "").alias("text"),
        aggregate("messages", initial_state, accumulate_loss_spans).spans.alias(
            "loss_spans"
        ),
    )
