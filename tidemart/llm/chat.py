"""Render multi-party dialogues as training examples from each participant's perspective."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    format_string,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
)

from tidemart.llm.common.tasks import sanitize_utf8
from tidemart.operators.joins import join_lookup, union_all
from tidemart.operators.ordering import with_running_totals
from tidemart.sources.scratch import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
MAX_POSITION = 2**63 - 1
TURN_ORDER = ("turn", "speaker", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat message format: `start`, the role, a newline, the text, `end` and another newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    own_role: str = "assistant"
    named_role: str = "user name=%s"

    def defused(self, text: Column) -> Column:
        """Escape markers in `text` by inserting a space, so it can't inject another message."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    def message(self, turn: Column, perspective: Column) -> Column:
        """Render a turn as a struct of `head`, `body` and `own` (the speaker is `perspective`)."""
        is_own_turn = turn.speaker == perspective
        speaker_name = regexp_replace(self.defused(turn.speaker), r"\s+", "_")
        role = (
            when(turn.speaker == SYSTEM, SYSTEM)
            .when(is_own_turn, self.own_role)
            .otherwise(format_string(self.named_role, speaker_name))
        )
        return struct(
            concat(lit(self.start), role, lit("\n")).alias("head"),
            concat(self.defused(turn.text), lit(self.end)).alias("body"),
            is_own_turn.alias("own"),
        )


def rotate_perspectives(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
) -> DataFrame:
    """Render each dialogue once per speaker, as the assistant, with all others as named users.

    Returns `conv_id`, `perspective`, `part`, `n_turns`, the rendered `text`, and `loss_spans`: the
    zero-based `[start, stop)` character ranges of the speaker's own texts and end markers.
    `loss_chars` is their total length; all other characters are masked.

    Dialogues longer than `turns_per_part` turns continue in parts 1, 2 and so on, so no task holds
    an entire large dialogue. Concatenating the parts in order gives the full rendering.

    `system` is not a participant and is always masked, so system-only dialogues produce no rows.
    Null speakers become `unknown`, null texts become empty, and null conversation ids form one
    dialogue. Null turn numbers sort last, ties are all kept in a deterministic order, and exact
    duplicates are removed. Other columns are ignored. Text is never truncated, and empty input
    produces no rows.
    """
    df = turns_df.select(
        struct(col(conversation).alias("conv_id")).alias("dialogue"),
        coalesce(col(turn).cast("long"), lit(MAX_POSITION)).alias("turn"),
        coalesce(sanitize_utf8(speaker), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        coalesce(sanitize_utf8(text), lit("")).alias("text"),
    )
    turn_counts_df = df.groupBy("dialogue").count()
    oversized_df = materialize(
        turn_counts_df.filter(col("count") > turns_per_part).drop("count")
    )
    unsplit_df = join_lookup(df, oversized_df, "dialogue", "left_anti")
    split_df = _assign_parts(
        join_lookup(df, oversized_df, "dialogue", "left_semi"), turns_per_part
    )
    speakers_df = (
        df.filter(col("speaker") != SYSTEM).select("dialogue", "speaker").distinct()
    )
    perspectives_df = speakers_df.join(
        split_df.select("dialogue", "part").distinct(), "dialogue", "left"
    )

    # A single struct join key lets the join reuse the shuffle from the groupBy.
    join_key = expr("struct(dialogue.conv_id, coalesce(part, 0) AS part) AS key")
    sorted_turns = array_sort(collect_set(struct(*TURN_ORDER)))
    dialogues_df = (
        union_all([unsplit_df, split_df])
        .groupBy(join_key)
        .agg(sorted_turns.alias("turns"))
    )
    joined_df = dialogues_df.join(
        perspectives_df.select(join_key, col("speaker").alias("perspective")), "key"
    )
    messages = transform("turns", lambda t: template.message(t, col("perspective")))
    lines = transform("messages", lambda m: concat(m["head"], m["body"], lit("\n")))
    rendered_df = joined_df.withColumn("messages", messages).select(
        "key.conv_id",
        "perspective",
        "key.part",
        size("messages").alias("n_turns"),
        array_join(lines, "").alias("text"),
        _compute_loss_spans(col("messages")).alias("loss_spans"),
    )
    loss_chars = aggregate(
        "loss_spans", lit(0), lambda acc, span: acc + span.stop - span.start
    )
    return rendered_df.withColumn("loss_chars", loss_chars)


def _assign_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Deduplicate turns and assign each a `part`, using a distributed running count per dialogue."""
    numbered_df = with_running_totals(
        df.distinct(), TURN_ORDER, {"part": "1"}, within=["dialogue"]
    )
    return numbered_df.withColumn("part", expr(f"(part - 1) div {turns_per_part}"))


def _compute_loss_spans(messages: Column) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def update_state(acc: Column, message: Column) -> Column:
        start = acc.position + length(message["head"])
        stop = start + length(message["body"])
        updated_spans = array_append(
            acc.spans, struct(start.alias("start"), stop.alias("stop"))
        )
        return make_state(
            stop + 1, when(message["own"], updated_spans).otherwise(acc.spans)
        )

    initial_state = make_state(
        lit(0), array().cast("array<struct<start: int, stop: int>>")
    )
    return aggregate(messages, initial_state, update_state, lambda acc: acc.spans)
