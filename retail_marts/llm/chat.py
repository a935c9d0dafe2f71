"""Format conversations with any chat template and compute the spans for loss masking.

A template is a black-box function from turns to text. Each turn is located by rendering the
conversation up to and including it, then comparing that with the rendering one turn shorter. If the
shorter rendering is not a prefix of the longer one, the template rewrites earlier output.
"""

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial
from itertools import batched, groupby, starmap
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, floor, lit
from pyspark.sql.pandas.types import from_arrow_schema

from retail_marts.llm.expressions import text_or_empty
from retail_marts.llm.runtime import ship_library


class Turn(NamedTuple):
    role: str
    text: str


class TurnSpan(NamedTuple):
    """Code point offsets of a turn in the formatted text, with and without its markers."""

    start: int
    end: int
    text_start: int
    text_end: int


Template = Callable[[Sequence[Turn]], str]

# Control strings used by ``instruction_template``.
BEGIN, END = "<s>", "</s>"
USER_OPEN, USER_CLOSE = "[INST]", "[/INST]"
ROLE_OPEN, ROLE_CLOSE = "[ROLE]", "[/ROLE]"
CONTROL_STRINGS = [BEGIN, END, USER_OPEN, USER_CLOSE, ROLE_OPEN, ROLE_CLOSE]

_CONTROL_RE = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
_ESCAPED_CHAR_RE = re.compile(r"\\(.)", re.DOTALL)
_FORMATTED_TURN_RE = re.compile(
    r"\[INST\](.*?)\[/INST\]|\[ROLE\](.*?)\[/ROLE\](.*?)</s>", re.DOTALL
)

_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_FORMATTED_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("part", pa.int64()),
        ("formatted", pa.string()),
        (
            "turn_spans",
            pa.list_(pa.struct([(name, pa.int32()) for name in TurnSpan._fields])),
        ),
        ("loss_spans", pa.list_(_SPAN_TYPE)),
        ("rewritten_at", pa.int32()),
    ]
)
_CONVERSATIONS_PER_BATCH = 512
_CONTEXT_TURNS = 32


def instruction_template(turns: Sequence[Turn]) -> str:
    """Wrap user turns in instruction markers and tag all other turns with their role."""
    return BEGIN + "".join(
        (
            f"{USER_OPEN}{escape(text)}{USER_CLOSE}"
            if role == "user"
            else f"{ROLE_OPEN}{escape(role)}{ROLE_CLOSE}{escape(text)}{END}"
        )
        for role, text in turns
    )


def parse_instructions(formatted: str) -> list[Turn]:
    """Parse the output of ``instruction_template`` back into turns."""
    return [
        (
            Turn("user", unescape(match[1]))
            if match[1] is not None
            else Turn(unescape(match[2]), unescape(match[3]))
        )
        for match in _FORMATTED_TURN_RE.finditer(formatted)
    ]


def escape(text: str) -> str:
    """Double each backslash, then insert one after the first character of each control string."""
    return _CONTROL_RE.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return _ESCAPED_CHAR_RE.sub(r"\1", text)


def format_conversations(
    turns: DataFrame,
    template: Template = instruction_template,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format rows of ``turn``, ``role`` and ``text`` into one row per ``conv_id`` and ``part``.

    - ``formatted``: all turns rendered with the template;
    - ``turn_spans``: a ``TurnSpan`` for each turn;
    - ``loss_spans``: the text spans of turns whose role is in ``trained_roles``;
    - ``rewritten_at``: the zero-based index of the first turn that changed earlier output, or null.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored.

    By default the whole conversation is part 0 and must fit in a single value. Set
    ``turns_per_part`` to split a conversation of any length by turn number into samples that
    separate tasks can format.
    """
    ship_library(turns.sparkSession)
    role = coalesce("role", lit("")).alias("role")
    part = floor(col("turn") / turns_per_part) if turns_per_part else lit(0)
    key_columns = col("conv_id").cast("long"), part.cast("long").alias("part")
    return (
        turns.select(*key_columns, "turn", role, text_or_empty().alias("text"))
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", asc_nulls_last("turn"), "role", "text")
        .drop("turn")
        .mapInArrow(
            partial(
                _format_batches,
                template=template,
                trained_roles=frozenset(trained_roles),
            ),
            from_arrow_schema(_FORMATTED_SCHEMA),
        )
    )


def locate_turns(
    turns: list[Turn], template: Template
) -> tuple[str, list[TurnSpan], int | None]:
    """Return the formatted text, turn spans, and index of the first turn to rewrite output, if any.

    Prefixes of a long conversation are first rendered from a window of recent turns, which takes
    linear time. That result is used only if the concatenated segments match the full rendering.
    """
    formatted = template(turns)
    for context_turns in sorted({min(_CONTEXT_TURNS, len(turns)), len(turns)}):
        rebuilt, spans = _render_incrementally(turns, template, context_turns)
        if len(spans) == len(turns) and rebuilt == formatted:
            return formatted, spans, None

    text_spans = [
        _find_text_span(turns, index, template, len(formatted))
        for index in range(len(turns))
    ]
    return (
        formatted,
        [TurnSpan(*text_span, *text_span) for text_span in text_spans],
        len(spans),
    )


def _render_incrementally(
    turns: list[Turn], template: Template, context_turns: int
) -> tuple[str, list[TurnSpan]]:
    """Render one turn at a time, stopping at the first turn that changes earlier output."""
    segments, spans, previous, offset = [], [], "", 0
    for index in range(len(turns)):
        window_start = max(index // context_turns - 1, 0) * context_turns
        window = turns[window_start : index + 1]
        if window_start and index % context_turns == 0:
            previous = template(window[:-1])
        current = template(window)
        if not current.startswith(previous):
            break
        segments.append(current[len(previous) :])
        text_span = _find_text_span(window, len(window) - 1, template, len(current))
        text_span = [offset + max(bound - len(previous), 0) for bound in text_span]
        spans.append(TurnSpan(offset, offset + len(segments[-1]), *text_span))
        previous, offset = current, spans[-1].end
    return "".join(segments), spans


def _find_text_span(
    turns: list[Turn], index: int, template: Template, length: int
) -> tuple[int, int]:
    """Return the span of a turn's text in a rendering of the given ``length``; empty if omitted.

    Renders twice with different placeholders for the text. The common prefix and suffix of the two
    results are exactly the output surrounding it.
    """

    def render_code_points(placeholder: str) -> np.ndarray:
        probe_turns = [
            *turns[:index],
            turns[index]._replace(text=placeholder),
            *turns[index + 1 :],
        ]
        return np.frombuffer(template(probe_turns).encode("utf-32-le"), np.uint32)

    probe_a = render_code_points("a")
    probe_b = render_code_points("b")
    min_length = min(len(probe_a), len(probe_b))
    diffs_from_start = np.flatnonzero(probe_a[:min_length] != probe_b[:min_length])
    diffs_from_end = np.flatnonzero(
        probe_a[::-1][:min_length] != probe_b[::-1][:min_length]
    )
    if not len(diffs_from_start) or not len(diffs_from_end):
        return 0, 0
    start = int(diffs_from_start[0])
    suffix_length = min(int(diffs_from_end[0]), length)
    return min(start, length - suffix_length), length - suffix_length


def _format_batches(
    batches: Iterator[pa.RecordBatch],
    template: Template,
    trained_roles: Collection[str],
) -> Iterator[pa.RecordBatch]:
    def format_conversation(key: tuple, rows: Iterator[dict]) -> dict:
        turns = [Turn(row["role"], row["text"]) for row in rows]
        formatted, spans, rewritten_at = locate_turns(turns, template)
        loss_spans = [
            (span.text_start, span.text_end)
            for turn, span in zip(turns, spans)
            if turn.role in trained_roles
        ]
        return dict(
            zip(
                _FORMATTED_SCHEMA.names,
                [*key, formatted, spans, loss_spans, rewritten_at],
            )
        )

    rows = (row for batch in batches for row in batch.to_pylist())
    conversations = starmap(
        format_conversation, groupby(rows, itemgetter("conv_id", "part"))
    )
    for chunk in batched(conversations, _CONVERSATIONS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), _FORMATTED_SCHEMA)
