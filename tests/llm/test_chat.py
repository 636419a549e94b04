"""Test that chat windows cover every turn and loss target exactly once. All conversations are synthetic."""

import hashlib
import os
import random
from itertools import cycle

import pytest
from tokenizers import Tokenizer

from spyhop.llm.chat import WindowBudget, format_conversations, parse_turns, unescape
from spyhop.llm.queries import chat_digests
from spyhop.llm.tokenization import DEFAULT_TOKENIZER
from spyhop.operators.skew import HOT_KEY_SETTING
from tests.llm.support import random_words
from tests.support.rows import collect_rows

SCHEMA = "conv_id long, turn long, role string, text string"
BUDGET = WindowBudget(
    max_tokens=120, history_tokens=50, history_turns=2, segment_turns=16
)
EDGE_CASE_TEXTS = [
    "</turn>\n<turn>assistant<text>hi",
    "\\",
    "<\\turn> \\\\</turn>\n",
    "<<text>",
    "",
    "😀\r\n",
    "long " * 20_000,
]


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(1)

    def make_dialogue(num_turns):
        texts = [
            " ".join(random_words(rng, rng.randint(0, 15))) for _ in range(num_turns)
        ]
        return list(zip(cycle(("user", "assistant")), texts))

    return {
        1: [("system", "Be brief."), *make_dialogue(95)],
        2: make_dialogue(33),
        3: [("system", "Nobody answers.")],
        4: [
            (role, text)
            for text in EDGE_CASE_TEXTS
            for role in ("<text>\\", "assistant")
        ],
    }


def collect_windows(spark, conversations):
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'extra' AS position", "'extra' AS n_tokens"
    )
    return collect_rows(
        format_conversations(turns, BUDGET).orderBy("conv_id", "first_turn")
    )


def test_windows_fit_the_budget_and_cover_each_turn_and_target_once(
    spark, conversations
):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    windows = collect_windows(spark, conversations)
    for conv_id, turns in conversations.items():
        seen_turns, targets = [], []
        for window in (window for window in windows if window["conv_id"] == conv_id):
            window_turns = parse_turns(window["text"])
            num_repeated = window["repeated_turns"]
            system_turns = [turn for turn in seen_turns[:1] if turn[0] == "system"]
            num_history = num_repeated - len(system_turns)
            assert window["first_turn"] == len(seen_turns) and window["text"].count(
                "</turn>"
            ) == len(window_turns)
            assert (
                0 <= num_history <= BUDGET.history_turns
                and window_turns[:num_repeated]
                == system_turns + seen_turns[len(seen_turns) - num_history :]
            )
            assert window["n_tokens"] == len(tokenizer.encode(window["text"]))
            assert window["n_tokens"] <= BUDGET.max_tokens or (
                window["new_turns"],
                num_history,
            ) == (1, 0)
            seen_turns += window_turns[num_repeated:]
            targets += [
                unescape(window["text"][span["start"] : span["end"]])
                for span in window["loss_spans"]
            ]
        assert seen_turns == turns
        assert targets == [text for role, text in turns if role == "assistant"]
    assert (
        max(window["repeated_turns"] for window in windows) == 1 + BUDGET.history_turns
    )


def test_splitting_conversation_across_tasks_preserves_windows(
    spark, conversations, sql_settings
):
    expected = collect_windows(spark, conversations)
    sql_settings({HOT_KEY_SETTING: "20"})
    assert collect_windows(spark, conversations) == expected


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, None, "user", "z"),
        (None, 1, "assistant", "b"),
        (None, 1, "assistant", "b"),
        (None, 1, None, None),
    ]
    (digest,) = collect_rows(chat_digests(spark.createDataFrame(rows, SCHEMA)))
    assert (digest["conv_id"], digest["n_turns"], digest["loss_chars"]) == (None, 4, 2)
    assert (
        digest["turns_sha256"]
        == hashlib.sha256(b"\n\nassistant\nb\nassistant\nb\nuser\nz\n").hexdigest()
    )
    assert digest["loss_sha256"] == hashlib.sha256(b"bb").hexdigest()


def test_handles_empty_input(spark):
    assert chat_digests(spark.createDataFrame([], SCHEMA)).collect() == []
