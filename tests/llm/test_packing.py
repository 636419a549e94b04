"""Tests for tokenization and sequence packing: every token must be recoverable exactly once and in order."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spyhop.llm import queries
from spyhop.llm.pack_plan import Pack, non_negative_least_squares, plan_packs
from spyhop.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from spyhop.llm.tokenization import DEFAULT_TOKENIZER, Encoder
from tests.llm.support import make_documents, random_words
from tests.support.rows import collect_rows, collect_values

FRAGMENTS = [
    *" \n\t\xa0\x85 \x1c'sé×.1字😀",
    "  ",
    " the",
    "'ll",
    " été",
    "<|endoftext|>",
    " <|",
    "!" * 150,
]


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


def test_least_squares_solution_is_optimal():
    rng = np.random.default_rng(0)
    matrix = rng.random((20, 60))
    target = rng.random(20)
    solution = non_negative_least_squares(matrix, target)
    negative_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and negative_gradient.max() < 1e-6
        and np.abs(negative_gradient * solution).max() < 1e-6
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 300), st.integers(1, 10**10), max_size=30),
    st.integers(300, 600),
)
def test_plan_matches_length_histogram(histogram, window):
    planned_counts = Counter()
    for pack in plan_packs(histogram, window):
        assert 0 < pack.tokens <= window and pack.repeats > 0
        for length, piece_count in pack.runs:
            planned_counts[length] += piece_count * pack.repeats
    assert planned_counts == histogram


def test_plan_finds_optimal_packing_missed_by_best_fit():
    assert plan_packs({4: 1000, 3: 2000}, 10) == [Pack(((4, 1), (3, 2)), 1000)]


def test_sequences_contain_each_document_exactly_once(spark):
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, rng.randint(1, 90))) for _ in range(300)]
    texts += [None, "", " a" * 63, " a" * 64, "word " * 30_000, *["same length"] * 150]
    pieces_df = tokenize_and_split(
        make_documents(spark, texts, clashing=("length", "ids")), window=64
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'extra' AS offset", "'extra' AS count"), window=64
    )

    pieces_by_doc = defaultdict(list)
    sequences = collect_rows(assemble_sequences(packed_df, window=64, pad_id=7))
    for sequence in sequences:
        token_ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        offset = 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset
            offset += piece["length"]
            pieces_by_doc[piece["doc_id"]].append(
                (piece["start"], token_ids[piece["offset"] : offset])
            )
        assert len(token_ids) == 64 and token_ids[offset:] == [7] * (
            64 - sequence["n_tokens"]
        )

    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    for doc_id, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [
            token
            for _, piece_tokens in sorted(pieces_by_doc[doc_id])
            for token in piece_tokens
        ] == expected
    assert sum(sequence["n_tokens"] for sequence in sequences) > 0.99 * 64 * len(
        sequences
    )


def test_sample_corpus_padding_is_below_one_percent(spark, corpus_dir):
    pieces = collect_values(
        queries.packed_pieces(spark, corpus_dir), "sequence_id", "length"
    )
    assert sum(length for _, length in pieces) > 0.99 * 2048 * len(dict(pieces))


def test_packing_handles_duplicates_null_ids_empty_input_and_oversized_pieces(spark):
    pieces_df = tokenize_and_split(
        spark.createDataFrame(
            [(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string"
        )
    )
    assert sorted(collect_values(pack_pieces(pieces_df), "sequence_id", "offset")) == [
        (0, 0),
        (0, 2),
        (0, 4),
    ]
    assert pack_pieces(tokenize_and_split(make_documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(pieces_df, window=1)
