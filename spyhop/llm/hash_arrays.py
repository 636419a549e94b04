"""Read-only maps from 64-bit hashes to rows of counts, stored as sorted arrays in files that workers memory-map."""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from spyhop.llm.arrays import (
    hash_rows,
    build_list_array,
    narrowed,
    lengths_to_offsets,
    group_indices_by_label,
)

_KEYS_PER_SLOT = 16


class ShardedHashMap(NamedTuple):
    """A map stored under `uri` with `width` counts per key, partitioned into files by hash modulo `shards`.

    Each shard is sorted by hash. The leading bits of a hash select a slot in an offset table and the next 32 bits
    are stored as a fingerprint, giving a false positive rate of about 1 in 400 million. Rows of counts are
    dictionary-encoded, so duplicates are stored once.
    """

    uri: str
    shards: int
    width: int

    def write_shard(
        self, shard: int, hashes: np.ndarray, counts: Sequence[np.ndarray]
    ) -> None:
        """Write `hashes` (sorted ascending) and their `counts` columns. A task retry overwrites the whole file."""
        slot_bits = max(1, (len(hashes) // _KEYS_PER_SLOT).bit_length())
        slots, fingerprints = _split_hashes(hashes, slot_bits)
        encoded_rows = pa.array(hash_rows(counts)).dictionary_encode()
        codes = encoded_rows.indices.to_numpy()
        distinct_idx = np.empty(len(encoded_rows.dictionary), np.int64)
        distinct_idx[codes] = np.arange(len(codes))
        slot_offsets = lengths_to_offsets(np.bincount(slots, minlength=1 << slot_bits))
        distinct_rows = np.column_stack(
            [column[distinct_idx].astype(np.int64) for column in counts]
        )
        arrays = [
            fingerprints,
            *map(narrowed, (slot_offsets, codes, distinct_rows.ravel())),
        ]
        batch = pa.record_batch(
            {
                str(i): build_list_array(array, [len(array)])
                for i, array in enumerate(arrays)
            }
        )

        fs, folder = (
            (LocalFileSystem(), self._mount())
            if self._mount()
            else _resolve_filesystem(self.uri)
        )
        temp_path = f"{folder}/draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        fs.move(temp_path, f"{folder}/{shard}.arrow")

    def share(self, spark: SparkSession) -> None:
        """Distribute the shard files to workers, unless they can be memory-mapped in place on a shared mount."""
        if not self._mount():
            spark.sparkContext.addFile(self.uri, recursive=True)

    def open(self) -> "MappedHashArrays":
        """Open the map for lookups on a worker. `share` must be called first."""
        return MappedHashArrays(
            self._mount() or SparkFiles.get(self.uri.rpartition("/")[2]),
            self.shards,
            self.width,
        )

    def _mount(self) -> str | None:
        return self.uri.removeprefix("file:") if self.uri.startswith("file:") else None


class MappedHashArrays:
    """Hash lookups over memory-mapped shards. All workers on a host share the mapped pages."""

    def __init__(self, folder: str, num_shards: int, width: int):
        self._folder = folder
        self._shards = num_shards
        self._width = width
        self._mapped: dict[int, list[np.ndarray]] = {}

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return a matrix with one column of unsigned counts per hash. Missing hashes get all zeros."""
        rows = [np.zeros((1, self._width), np.uint8)]
        row_idx = np.zeros(len(hashes), np.int32)
        num_rows = 1
        for shard, hash_idx in group_indices_by_label(hashes % np.uint64(self._shards)):
            fingerprints, slot_offsets, codes, counts = self._arrays(shard)
            if len(fingerprints):
                found_idx, entry_idx = _binary_search(
                    fingerprints, slot_offsets, hashes.take(hash_idx)
                )
                rows.append(
                    counts.reshape(-1, self._width).take(codes.take(entry_idx), axis=0)
                )
                row_idx[hash_idx.take(found_idx)] = np.arange(
                    num_rows, num_rows + len(found_idx), dtype=np.int32
                )
                num_rows += len(found_idx)
        return np.concatenate(rows).take(row_idx, axis=0).T

    def _arrays(self, shard: int) -> list[np.ndarray]:
        if shard not in self._mapped:
            with pa.memory_map(f"{self._folder}/{shard}.arrow") as file:
                batch = pa.ipc.open_file(file).get_batch(0)
            self._mapped[shard] = [column.values.to_numpy() for column in batch.columns]
        return self._mapped[shard]


def _binary_search(
    fingerprints: np.ndarray, slot_offsets: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search each hash's slot. Return the indices of the hashes found and their positions in `fingerprints`."""
    slots, targets = _split_hashes(hashes, (len(slot_offsets) - 1).bit_length() - 1)
    start = slot_offsets.take(slots).astype(np.int64)
    end = slot_offsets[1:].take(slots).astype(np.int64)
    last = np.maximum(end - 1, 0)
    positions = np.minimum(start, last)
    for power in reversed(range(int((last - positions).max()).bit_length())):
        # Probes past the end of a slot are clamped to its last fingerprint.
        positions += (
            fingerprints.take(np.minimum(positions + (1 << power), last)) <= targets
        ) * (1 << power)
    positions = np.minimum(positions, last)
    found_idx = np.flatnonzero(
        (end > start) & (fingerprints.take(positions) == targets)
    )
    return found_idx, positions.take(found_idx)


def _split_hashes(hashes: np.ndarray, slot_bits: int) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> np.uint64(64 - slot_bits)).astype(np.int64), (
        hashes >> np.uint64(32 - slot_bits)
    ).astype(np.uint32)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
