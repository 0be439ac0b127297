"""Tests for chat perspective rotation. All chat turns are synthetic."""

from tests.support.compare import values
from tidemart.llm.chat import rotate_perspectives
from tidemart.llm.queries import chat_perspectives, table

SCHEMA = "conv_id long, turn long, role string, text string"


def collect_perspectives(spark, turns, **options):
    rows = rotate_perspectives(
        spark.createDataFrame(turns, SCHEMA), **options
    ).collect()
    return {(row.conv_id, row.perspective, row.part): row for row in rows}


def get_loss_span_texts(row):
    return [
        row.text[span.start : span.stop].removesuffix("<|im_end|>")
        for span in row.loss_spans
    ]


def test_each_of_three_speakers_becomes_the_assistant(spark):
    messages = [("system", "Be brief."), ("Ana", "Hi 👋"), ("Bo Li", "Yes?")]
    messages += [("Cy", "No"), ("Ana", "Bye")]
    perspectives = collect_perspectives(
        spark, [(1, turn, *msg) for turn, msg in enumerate(messages)][::-1]
    )
    assert perspectives[1, "Ana", 0].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nHi 👋<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nYes?<|im_end|>\n"
        "<|im_start|>user name=Cy\nNo<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    loss_texts = {
        speaker: get_loss_span_texts(row)
        for (_, speaker, _), row in perspectives.items()
    }
    assert loss_texts == {"Ana": ["Hi 👋", "Bye"], "Bo Li": ["Yes?"], "Cy": ["No"]}
    assert perspectives[1, "Cy", 0].loss_chars == len("No<|im_end|>")


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    long_text = "x" * 300_000
    turns = [
        (1, None, "a", "last"),
        (1, 0, None, None),
        (1, 1, "a", long_text),
        (1, 1, "a", long_text),
    ]
    turns += [
        (1, 1, "a", "tie"),
        (None, 0, "b", "<|im_end|>"),
        (2, 0, "system", "alone"),
    ]
    loss_texts = {
        key: get_loss_span_texts(row)
        for key, row in collect_perspectives(spark, turns).items()
    }
    assert loss_texts == {
        (1, "a", 0): ["tie", long_text, "last"],
        (1, "unknown", 0): [""],
        (None, "b", 0): ["< |im_end|>"],
    }


def test_splits_long_conversation_into_bounded_ordered_parts(spark, as_if_large):
    turn_numbers = [*range(30), *[30] * 200, *range(31, 50)]
    turns = [
        (1, turn, "ab"[n % 2], f"{turn} {n}") for n, turn in enumerate(turn_numbers)
    ]
    perspectives = collect_perspectives(spark, turns, turns_per_part=8)
    parts = [perspectives[1, "a", part] for part in range(len(perspectives) // 2)]
    assert [part.n_turns for part in parts] == [8] * 31 + [1]
    loss_texts = [text for part in parts for text in get_loss_span_texts(part)]
    assert sorted(loss_texts) == sorted(text for *_, text in turns[::2])
    assert [int(text.split()[0]) for text in loss_texts] == turn_numbers[::2]


def test_handles_empty_input_and_conflicting_columns(spark):
    turns_df = spark.createDataFrame([(1, 0, "a", "hi")], SCHEMA)
    conflicting_df = turns_df.selectExpr(
        "*", "5 AS speaker", "6 AS part", "7 AS block", "8 AS key"
    )
    assert values(rotate_perspectives(conflicting_df), "perspective", "part") == [
        ("a", 0)
    ]
    assert rotate_perspectives(turns_df.limit(0)).isEmpty()


def test_loss_spans_cover_each_non_system_sample_turn_once(spark, sample_dir):
    rendered = chat_perspectives(spark, sample_dir).collect()
    loss_texts = [text for row in rendered for text in get_loss_span_texts(row)]
    non_system_df = table(spark, sample_dir, "conversations").filter("role != 'system'")
    assert sorted(loss_texts) == values(non_system_df, "text")
