"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

CHUNK_BYTES = 4 << 20

# The odd number closest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """The words of several texts: text `i` is `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Consecutive runs of whole texts, each of about `CHUNK_BYTES`, which bounds the working memory.

    That memory goes back to the system after the last run, so that an idle worker does not sit on it.
    """
    starts = find_run_starts(
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    )
    yield from (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> EncodedWords:
    """Cut non-null texts at ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    parts = lists.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
    filled = pc.binary_length(parts).to_numpy() > 0
    if not filled.all():
        parts = parts.filter(filled)
        offsets = lengths_to_offsets(filled)[offsets]
    encoded = parts.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each row of some columns of non-negative integers."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = extend_hashes(hashes, column)
    return hashes


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The hashes of sequences after one more value is appended to each."""
    mixed = values.astype(np.uint64)
    mixed += hashes
    mixed += HASH_MULTIPLIER
    for _ in range(2):
        mixed *= HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(32)
    return mixed


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The places at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return np.flatnonzero(begins)


def spread(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of some consecutive runs, the number of its run and its place within it."""
    runs = np.repeat(np.arange(len(lengths)), lengths)
    return runs, np.arange(len(runs)) - lengths_to_offsets(lengths)[runs]


def positions_within_runs(values: np.ndarray) -> np.ndarray:
    """How many equal values come directly before each value."""
    return spread(np.diff(find_run_starts(values), append=len(values)))[1]


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of `values` between each two consecutive offsets. An empty run sums to 0."""
    sums = np.add.reduceat(np.append(values, 0), offsets[:-1])
    return np.where(np.diff(offsets) > 0, sums, 0)


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """Non-negative integers in the smallest type that holds them, which is faster to sort and to pick from."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))), copy=False)


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct non-negative label with the places, ascending, at which it occurs."""
    narrow = narrowed(labels)
    order = np.argsort(narrow, kind="stable")
    for start, end in pairwise(
        [*find_run_starts(narrow.take(order)).tolist(), len(order)]
    ):
        yield int(narrow[order[start]]), order[start:end]


def build_list_array(
    values: np.ndarray, lengths: np.ndarray | Sequence[int]
) -> pa.Array:
    """`values` cut into consecutive lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    """The items of all lists of a column, in order."""
    return pc.list_flatten(lists).to_numpy()


def list_parent_indices(lists: pa.ChunkedArray) -> np.ndarray:
    """The row that each of the `list_items` belongs to."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())


def serialize_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Equally long columns of non-negative integers as one small value for a shuffle.

    Bytes of equal significance are compressed together, so a column costs little more than its entropy.
    """
    widths = [
        max(1, (int(column.max(initial=0)).bit_length() + 7) // 8) for column in columns
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=sum(widths) * len(columns[0])
    )
    parts = [bytes([len(widths), *widths])]
    for column, width in zip(columns, widths):
        planes = (
            np.ascontiguousarray(column).view(np.uint8).reshape(-1, column.itemsize).T
        )
        for plane in planes[:width]:
            parts += [
                compressor.compress(plane.copy()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, compressor.flush()])


def deserialize_columns(packet: bytes) -> np.ndarray:
    """The columns given to `pack_columns`, as the rows of a matrix."""
    widths = packet[1 : packet[0] + 1]
    planes = np.frombuffer(
        zstandard.decompress(packet[len(widths) + 1 :]), np.uint8
    ).reshape(sum(widths), -1)
    columns = np.zeros((len(widths), planes.shape[1], 8), np.uint8)
    for plane, column, byte in zip(planes, *spread(np.array(list(widths)))):
        columns[column, :, byte] = plane
    return columns.view(np.uint64)[:, :, 0]
