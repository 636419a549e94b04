"""Encode text to token ids with a `tokenizers` file, once per distinct word where the tokenizer allows it."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spyhop.llm.arrays import build_list_array, lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The pre-tokenization pattern that byte-level BPE applies before merging bytes.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A space followed by a short run of printable Latin characters, which all Unicode versions classify the same way.
_PLAIN_WORD_PATTERN = r"^ [!-~\x{C0}-\x{17F}\n]{0,100}[!-~\x{C0}-\x{17F}]$"

_ID_LIST_TYPE = pa.list_(pa.uint32())


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file (a few megabytes at most). The default file is read from $TOKENIZER_DIR."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(tokenizer_path.read_text(encoding="utf-8"))


class Encoder:
    """Batch encoder whose ids match `tokenizers` with `add_special_tokens=False`, given the same tokenizer JSON.

    Byte-level BPE never merges across the space after a word, so a batch is split there and each distinct word is
    encoded once. Plain words go through `tiktoken` with the same merges, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._merger = None
        if ranks := _extract_byte_level_ranks(json.loads(tokenizer_json)):
            self._merger = tiktoken.Encoding(
                "",
                pat_str=_BYTE_LEVEL_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null."""
        if self._merger is None:
            return self._encode_each(texts)
        words, word_offsets = _split_at_word_boundaries(texts)
        words = words.dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        for added_token in self._added:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, added_token))
        utf8_bytes, offsets = _get_utf8_buffer(words.filter(is_plain))
        ids = self._merger.encode_to_numpy(
            utf8_bytes.tobytes().decode(), disallowed_special=()
        )
        plain_ids = build_list_array(
            ids,
            np.diff(
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            ),
        )
        all_ids = pa.concat_arrays(
            [plain_ids, self._encode_each(words.filter(pc.invert(is_plain)))]
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        return all_ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )


def _get_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the byte offset of each text."""
    texts = texts.cast(pa.large_string())
    joined = pc.binary_join(
        pa.LargeListArray.from_arrays([0, len(texts)], texts), pa.scalar("", texts.type)
    )[0]
    return np.frombuffer(joined.as_buffer(), np.uint8), lengths_to_offsets(
        pc.binary_length(texts).to_numpy()
    )


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space that follows a known non-whitespace character.

    Returns the words and the index of each text's first word.
    """
    utf8_bytes, offsets = _get_utf8_buffer(texts)
    space_positions = np.flatnonzero(utf8_bytes[2:] == ord(" ")) + 2
    prev_byte = utf8_bytes[space_positions - 1]
    second_prev_byte = utf8_bytes[space_positions - 2]
    is_printable_ascii = (prev_byte > 0x20) & (prev_byte < 0x7F)
    is_two_byte_letter = (second_prev_byte >= 0xC3) & (second_prev_byte <= 0xDF)
    is_boundary = np.zeros(len(utf8_bytes) + 1, bool)
    is_boundary[space_positions[is_printable_ascii | is_two_byte_letter]] = is_boundary[
        offsets
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(utf8_bytes)
    )
    return words, np.searchsorted(boundaries, offsets)


def _extract_byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Map each token's bytes to its id, or return None unless this is plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        == ("BPE", "ByteLevel", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    # The tokenizer file stores printable bytes as themselves and maps the rest, in order, to U+0100 and up.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    char_to_byte = {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    vocabulary = model["vocab"]
    if (
        merged_tokens != sorted(set(merged_tokens), key=vocabulary.get)
        or not char_to_byte.keys() <= vocabulary.keys()
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocabulary[token]
        for token in (*char_to_byte, *merged_tokens)
    }
