"""Test the array helpers against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spyhop.llm import arrays
from spyhop.llm.hash_arrays import ShardedHashMap
from tests.llm.support import split_words


@settings(deadline=None)
@given(st.lists(st.text("ab é\t\n\x0b\x1c\xa0"), max_size=6))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = arrays.split_words(pa.array(["skipped", *texts])[1:])
    flat_words = words.distinct.take(words.codes).to_pylist()
    assert [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(split_words, texts))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2**64 - 1), st.integers(0, 300)), min_size=1))
def test_column_serialization_round_trips(rows):
    columns = np.array(rows, np.uint64).T
    assert (
        arrays.deserialize_columns(arrays.serialize_columns(columns)) == columns
    ).all()


def test_chunks_cover_every_text_once(monkeypatch):
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 10)
    texts = pa.array(["", "abc", "x" * 50, "", "abcdef", "abcdef"])
    chunks = list(arrays.iter_text_chunks(texts))
    assert (
        len(chunks) > 1
        and pa.concat_arrays([texts[chunk] for chunk in chunks]) == texts
    )
    assert list(arrays.iter_text_chunks(texts[:0])) == []


def test_sharded_hash_map_finds_only_stored_keys(tmp_path):
    keys = np.random.default_rng(1).integers(0, 2**64, 20_000, np.uint64)
    stored_keys = np.sort(keys[keys % 4 > 0][:10_000])
    hash_map = ShardedHashMap(f"file:{tmp_path}", 4, 2)
    for shard in range(4):
        shard_keys = stored_keys[stored_keys % 4 == shard]
        hash_map.write_shard(
            shard, shard_keys, [shard_keys % 1000 + 1, shard_keys >> 20]
        )
    expected = np.array([keys % 1000 + 1, keys >> 20]) * np.isin(keys, stored_keys)
    assert (hash_map.open().lookup(keys) == expected).all()
