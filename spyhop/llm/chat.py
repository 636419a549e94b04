"""Split conversations into training windows that fit a token budget, with a loss mask over assistant responses.

Each turn is rendered as `<turn>ROLE<text>TEXT</turn>` followed by a newline. Roles and texts are escaped so that
content cannot be mistaken for a delimiter: backslashes are doubled, and a backslash is inserted after the `<` of
each of the three delimiters.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched, groupby
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spyhop.llm.arrays import iter_text_chunks
from spyhop.llm.runtime import ship_package
from spyhop.llm.tokenization import Encoder, broadcast_tokenizer
from spyhop.operators.joins import join_lookup
from spyhop.operators.ranking import with_group_row_number
from spyhop.operators.skew import apply_by_key_size

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"

_TURN_PATTERN = re.compile(f"{TURN_START}(.*?){TEXT_START}(.*?){TURN_END}", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)

_WINDOW_FIELDS = """first_turn long, new_turns int, repeated_turns int, text string, n_tokens long,
    loss_spans array<struct<start: long, end: long>>"""
_WINDOWS_PER_BATCH = 500


@dataclass(frozen=True)
class WindowBudget:
    """Limits on window size and on the history repeated as context.

    A new window also starts every `segment_turns` turns, so a very long conversation can be split across tasks.
    """

    max_tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 4
    segment_turns: int = 512

    def __post_init__(self):
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError(
                "history_turns must be at least 0 and less than segment_turns"
            )


class _Turn(NamedTuple):
    conv_id: object
    only_segment: int | None
    position: int
    role: str
    rendered: str
    tokens: int


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Split conversations (`conv_id`, `turn`, `role`, `text`) into windows of complete turns, one row per window.

    A window's `text` starts with `repeated_turns` turns of context: the conversation's initial system turn, if any,
    and as much history as the budget allows. These are followed by `new_turns` turns, starting at position
    `first_turn`. `loss_spans` (code point offsets, end exclusive) cover only the new assistant responses, so each
    response is a training target exactly once.

    Text is never truncated: a turn that exceeds the budget gets a window without history, and its `n_tokens` is over
    the limit. A null role or text is treated as empty. Rows with a null `turn` sort last, ties on `turn` are broken
    by role and text, and duplicate rows are kept as separate turns. Rows with a null `conv_id` form a single
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    ship_package(turns.sparkSession)
    tokenizer = broadcast_tokenizer(turns.sparkSession, tokenizer_path)
    turns = turns.select(
        "conv_id",
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    sort_order = [F.asc_nulls_last("turn"), "role", "text"]

    def build_by_conversation(df: DataFrame) -> DataFrame:
        position = (
            F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_order)) - 1
        )
        numbered = df.repartition("conv_id").withColumn("position", position)
        return _build_windows(
            numbered.withColumn("only_segment", F.lit(None).cast("long")),
            budget,
            tokenizer,
        )

    def build_by_segment(df: DataFrame) -> DataFrame:
        numbered = with_group_row_number(df, ["conv_id"], sort_order, "position")
        segments = _replicate_context_turns(
            numbered.withColumn("position", F.col("position") - 1), budget
        )
        return _build_windows(
            segments.repartition("conv_id", "only_segment"), budget, tokenizer
        )

    return apply_by_key_size(
        turns, ["conv_id"], build_by_conversation, build_by_segment
    )


def parse_turns(window_text: str) -> list[tuple[str, str]]:
    """Parse a window into unescaped (role, text) pairs, one per turn."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(window_text)
    ]


def unescape(content: str) -> str:
    """Reverse the escaping applied to a role or text when it was rendered into a window."""
    return _ESCAPE_PATTERN.sub(r"\1", content)


def _escape(col_name: str) -> Column:
    return F.regexp_replace(col_name, r"\\|<(?=/?turn>|text>)", r"$0\\")


def _replicate_context_turns(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn to its segment and copy it to later segments that need it as history or as the system turn."""
    segment_size = budget.segment_turns
    target_segments = F.expr(
        f"sequence(position DIV {segment_size}, (position + {budget.history_turns}) DIV {segment_size})"
    )
    later_segments = turns.where(
        f"position > 0 AND position % {segment_size} = 0"
    ).selectExpr("conv_id", f"position DIV {segment_size} AS only_segment")
    system_turns = join_lookup(
        later_segments, turns.where("position = 0 AND role = 'system'"), "conv_id"
    )
    return turns.withColumn("only_segment", F.explode(target_segments)).unionByName(
        system_turns
    )


def _build_windows(
    turns: DataFrame, budget: WindowBudget, tokenizer: Broadcast
) -> DataFrame:
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(_WINDOW_FIELDS)])
    arrow_schema = to_arrow_schema(schema)

    def split_into_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            _count_turn_tokens(batches, Encoder(tokenizer.value)),
            lambda turn: (turn.conv_id, turn.only_segment),
        )
        windows = (
            window
            for _, group in groups
            for window in _iter_conversation_windows(group, budget)
        )
        for window_batch in batched(windows, _WINDOWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(window_batch), arrow_schema)

    rendered = F.concat(
        F.lit(TURN_START),
        _escape("role"),
        F.lit(TEXT_START),
        _escape("text"),
        F.lit(TURN_END),
    )
    sorted_turns = turns.sortWithinPartitions("conv_id", "only_segment", "position")
    sorted_turns = sorted_turns.select(
        "conv_id", "only_segment", "position", "role", rendered.alias("rendered")
    )
    return sorted_turns.mapInArrow(split_into_windows, schema)


def _count_turn_tokens(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[_Turn]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["rendered"]):
            token_counts = pc.list_value_length(
                encoder.encode(batch["rendered"][chunk])
            )
            yield from map(
                _Turn,
                *(
                    column.to_pylist()
                    for column in (*batch[chunk].columns, token_counts)
                ),
            )


def _iter_conversation_windows(
    turns: Iterable[_Turn], budget: WindowBudget
) -> Iterator[dict]:
    system_turns, history = [], []
    for segment, rows in groupby(
        turns, lambda turn: turn.position // budget.segment_turns
    ):
        rows = list(rows)
        is_target_segment = rows[0].only_segment in (None, segment)
        starts_with_system = rows[0].position == 0 and rows[0].role == "system"
        if starts_with_system:
            system_turns = [rows.pop(0)]
        rows = history + rows
        if is_target_segment:
            available_tokens = budget.max_tokens - sum(
                turn.tokens for turn in system_turns
            )
            spans = list(
                _choose_spans(
                    [turn.tokens for turn in rows],
                    len(history),
                    available_tokens,
                    budget,
                )
            )
            if starts_with_system:
                yield _build_window_row(
                    [], system_turns + rows[: spans.pop(0)[2] if spans else 0]
                )
            for history_start, start, end in spans:
                yield _build_window_row(
                    system_turns + rows[history_start:start], rows[start:end]
                )
        history = rows[max(0, len(rows) - budget.history_turns) :]


def _choose_spans(
    token_counts: list[int], start: int, available_tokens: int, budget: WindowBudget
) -> Iterator[tuple[int, int, int]]:
    """Yield (history_start, start, end) per window: turns [history_start, start) are context, [start, end) are new."""
    prefix_sums = list(accumulate(token_counts, initial=0))
    while start < len(token_counts):
        history_budget = min(
            budget.history_tokens, available_tokens - token_counts[start]
        )
        history_start = bisect_left(
            prefix_sums,
            prefix_sums[start] - history_budget,
            max(0, start - budget.history_turns),
            start,
        )
        end = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
        )
        yield history_start, start, end
        start = end


def _build_window_row(context_turns: list[_Turn], new_turns: list[_Turn]) -> dict:
    offsets = accumulate(
        (len(turn.rendered) for turn in new_turns),
        initial=sum(len(turn.rendered) for turn in context_turns),
    )
    return {
        "conv_id": new_turns[0].conv_id,
        "first_turn": new_turns[0].position,
        "new_turns": len(new_turns),
        "repeated_turns": len(context_turns),
        "text": "".join(turn.rendered for turn in context_turns + new_turns),
        "n_tokens": sum(turn.tokens for turn in context_turns + new_turns),
        "loss_spans": [
            {
                "start": offset + turn.rendered.index(TEXT_START) + len(TEXT_START),
                "end": offset + len(turn.rendered) - len(TURN_END),
            }
            for offset, turn in zip(offsets, new_turns)
            if turn.role == "assistant"
        ],
    }
