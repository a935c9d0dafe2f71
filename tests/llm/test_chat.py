"""Tests for chat formatting. All conversations are synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st

from retail_marts.llm.chat import (
    CONTROL_STRINGS,
    Turn,
    escape,
    format_conversations,
    instruction_template,
    locate_turns,
    parse_instructions,
    unescape,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df

COLUMNS = "conv_id long, turn long, role, text"
DIALOGUE = list(map(Turn, ["user", "assistant"] * 2, ["2+2?", "(hm)4", "a", ""]))

adversarial_texts = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\<[/s>]a\n🙂", "INST"])
).map("".join)


@settings(deadline=None)
@given(
    st.lists(
        st.builds(Turn, st.just("user") | adversarial_texts, adversarial_texts),
        min_size=1,
    )
)
def test_formatted_conversations_round_trip(turns):
    formatted, spans, rewritten_at = locate_turns(turns, instruction_template)
    assert parse_instructions(formatted) == turns and rewritten_at is None
    assert "".join(formatted[span.start : span.end] for span in spans) == formatted
    for turn, span in zip(turns, spans):
        assert unescape(formatted[span.text_start : span.text_end]) == turn.text
        assert not any(control in escape(turn.text) for control in CONTROL_STRINGS)


def extract_turn_texts(turns, template) -> tuple[list[str], int | None]:
    formatted, spans, rewritten_at = locate_turns(turns, template)
    return [formatted[span.text_start : span.text_end] for span in spans], rewritten_at


def test_detects_rewrite_when_template_strips_earlier_reasoning():
    def render_without_prior_reasoning(turns):
        texts = [turn.text.replace("(hm)", "") for turn in turns[:-1]] + [
            turns[-1].text
        ]
        return "".join(f"<{turn.role}>{text};" for turn, text in zip(turns, texts))

    assert extract_turn_texts(DIALOGUE, render_without_prior_reasoning) == (
        ["2+2?", "4", "a", ""],
        2,
    )


def test_turns_omitted_by_template_get_empty_spans():
    def render_last_two_turns(turns):
        return "|".join(turn.text for turn in turns[-2:])

    assert extract_turn_texts(DIALOGUE[:3], render_last_two_turns) == (
        ["", "(hm)4", "a"],
        2,
    )


def test_history_dependent_template_receives_full_prefixes():
    def render_numbered_turns(turns):
        return "".join(f"{number}. {turn.text}\n" for number, turn in enumerate(turns))

    turns = DIALOGUE * 30
    assert extract_turn_texts(turns, render_numbered_turns) == (
        [turn.text for turn in turns],
        None,
    )


def test_rendering_cost_is_linear_in_conversation_length():
    rendered_turn_counts = []

    def render_and_count(turns):
        rendered_turn_counts.append(len(turns))
        return instruction_template(turns)

    turns = DIALOGUE * 500
    assert extract_turn_texts(turns, render_and_count) == (
        [turn.text for turn in turns],
        None,
    )
    assert sum(rendered_turn_counts) < 200 * len(turns)


def test_nulls_ties_and_duplicates_have_deterministic_order(spark):
    long_text = "é" * 300_000
    rows = [
        *[
            (1, None, "assistant", "last"),
            (1, 1, "user", "tie"),
            (1, 1, "assistant", long_text),
        ],
        *[
            (1, 0, None, None),
            (2, 0, "assistant", "twice"),
            (2, 0, "assistant", "twice"),
        ],
        (None, 0, "user", "lost"),
    ]
    result = format_conversations(
        with_conflicting_columns(make_df(spark, COLUMNS, rows))
    ).collect()
    assert {row.conv_id: parse_instructions(row.formatted) for row in result} == {
        1: [("", ""), ("assistant", long_text), ("user", "tie"), ("assistant", "last")],
        2: [("assistant", "twice")] * 2,
        None: [("user", "lost")],
    }
    loss_texts = {
        row.conv_id: [row.formatted[start:end] for start, end in row.loss_spans]
        for row in result
    }
    assert loss_texts == {1: [long_text, "last"], 2: ["twice"] * 2, None: []}


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, turn, "assistant", str(turn)) for turn in range(25)]
    parts = format_conversations(
        make_df(spark, COLUMNS, rows), turns_per_part=10
    ).orderBy("part")
    turns_by_part = [parse_instructions(row.formatted) for row in parts.collect()]
    assert list(map(len, turns_by_part)) == [10, 10, 5]
    assert [turn for part in turns_by_part for turn in part] == [
        row[2:] for row in rows
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_df(spark, COLUMNS, [])).collect() == []
