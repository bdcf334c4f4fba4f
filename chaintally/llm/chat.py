"""Render multi-party conversations as training examples, with each participant in turn as the assistant.

Only built-in Spark functions are used. Unless a conversation is oversized, its text is shuffled once and only then
replicated per participant.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from chaintally.operators.joins import fan_out, lookup_join
from chaintally.operators.running import running_sum, with_running_aggregates
from chaintally.storage.scratch import materialize_with_count

PART_CHARACTERS = 1 << 20
PART_TURNS = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, newline, text, ``closing``, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    system_speaker: str = "system"
    nameless_speaker: str = "unknown"


def render_participant_views(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_characters: int = PART_CHARACTERS,
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Render the turns ``conv_id, turn, <speaker_col>, text`` once for each participant in their conversation.

    The participant gets the role ``assistant``, everyone else gets ``user name=<speaker>``, and system turns keep their
    role. Each row has ``conv_id, participant, part, n_turns``, the rendered ``text`` and its loss mask: ``mask_spans``
    covers the participant's own texts and their closing delimiters (zero-based code point offsets, end exclusive), and
    ``n_target_chars`` is the total length of those spans.

    A conversation is emitted as part 0 unless it exceeds ``part_turns`` turns or about ``part_characters`` characters.
    Larger ones are split at turn boundaries into parts within those limits, which concatenate to the full conversation.

    Rows are deduplicated. Ties on turn number are broken by speaker and text, and null turn numbers sort first. Null
    text is treated as empty, and a null ``conv_id`` as a regular conversation. A null speaker is an anonymous user and
    not a participant, so a conversation with only anonymous and system turns produces no rows. Template delimiters in
    texts or names are escaped by inserting a space, to prevent turn injection. Other columns are ignored.
    """
    turns = turns.select(
        struct("conv_id").alias("conversation"),
        "turn",
        col(speaker_col).cast("string").alias("speaker"),
        coalesce("text", lit("")).alias("text"),
    )
    # Combine both limits into one capacity. A turn's weight is the larger of its character share and its turn share.
    weight = greatest(length("text").cast("long") * part_turns, lit(part_characters))
    capacity = part_characters * part_turns
    sizes = turns.groupBy("conversation").agg(F.sum(weight).alias("size"))
    oversized, oversized_count = materialize_with_count(
        sizes.filter(col("size") > capacity).select("conversation")
    )
    if not oversized_count:
        return _render(_build_unsplit_views(turns, template), template)

    unsplit_views = _build_unsplit_views(
        lookup_join(turns, oversized, "conversation", "left_anti"), template
    )
    split_views = _build_split_views(
        lookup_join(turns, oversized, "conversation", "left_semi"),
        template,
        weight,
        capacity,
    )
    return _render(unsplit_views.unionByName(split_views), template)


def _build_unsplit_views(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    conversations = turns.groupBy("conversation").agg(_collect_sorted_turns())
    speakers = F.filter(
        array_distinct("turns.speaker"),
        lambda speaker: speaker != template.system_speaker,
    )
    return conversations.withColumn("part", lit(0).cast("long")).withColumn(
        "participant", explode(speakers)
    )


def _build_split_views(
    turns: DataFrame, template: ChatTemplate, weight: Column, capacity: int
) -> DataFrame:
    """Split conversations of any size into parts without loading a whole conversation into a single task."""
    weighted = turns.distinct().withColumn("weight", least(weight, lit(capacity)))
    with_offsets = with_running_aggregates(
        weighted,
        by=["conversation"],
        order=["turn", "speaker", "text"],
        end=running_sum("weight"),
    )
    parts = with_offsets.groupBy(
        "conversation", expr(f"(end - weight) div {capacity}").alias("part")
    ).agg(_collect_sorted_turns())
    participants = (
        turns.filter(col("speaker") != template.system_speaker)
        .select("conversation", "speaker")
        .distinct()
    )
    return fan_out(
        parts, participants.toDF("conversation", "participant"), "conversation"
    )


def _collect_sorted_turns() -> Column:
    return sort_array(collect_set(struct("turn", "speaker", "text"))).alias("turns")


def _render(views: DataFrame, template: ChatTemplate) -> DataFrame:
    messages = transform(
        "turns", lambda turn: _render_message(turn, col("participant"), template)
    )
    rendered = views.withColumn("messages", messages).select(
        "conversation.conv_id",
        "participant",
        "part",
        size("messages").alias("n_turns"),
        array_join("messages.text", "").alias("text"),
        _target_spans(col("messages")).alias("mask_spans"),
    )
    target_char_count = aggregate(
        "mask_spans", lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    return rendered.withColumn("n_target_chars", target_char_count)


def _render_message(
    turn: Column, participant: Column, template: ChatTemplate
) -> Column:
    """Return a turn's rendered ``text`` and ``target`` start offset, which is null unless the participant is speaking."""
    is_participant = turn["speaker"] == participant
    name = regexp_replace(
        coalesce(turn["speaker"], lit(template.nameless_speaker)), r"\s", "_"
    )
    role = (
        when(is_participant, "assistant")
        .when(turn["speaker"] == template.system_speaker, "system")
        .otherwise(concat(lit("user name="), _sanitize_text(name, template)))
    )
    header = concat(lit(template.opening), role, lit("\n"))
    text = concat(
        header, _sanitize_text(turn["text"], template), lit(f"{template.closing}\n")
    )
    return struct(
        text.alias("text"), when(is_participant, length(header)).alias("target")
    )


def _sanitize_text(text: Column, template: ChatTemplate) -> Column:
    for delimiter in (template.opening, template.closing):
        text = replace(text, lit(delimiter), lit(f"{delimiter[:1]} {delimiter[1:]}"))
    return text


def _target_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        end = acc["offset"] + length(message["text"])
        span = struct(
            (acc["offset"] + message["target"]).alias("start"), (end - 1).alias("end")
        )
        spans = when(message["target"].isNull(), acc["spans"]).otherwise(
            array_append(acc["spans"], span)
        )
        return struct(end.alias("offset"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    return aggregate(
        messages,
        struct(lit(0).alias("offset"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]
