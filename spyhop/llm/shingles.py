"""Convert documents to sets of word shingles ordered by document frequency, with cost-based prefix lengths.

Documents are partitioned into blocks. Each block sends its partial shingle counts to the aggregating tasks and gets
the global totals back. A shingle costs one entry per block, regardless of how many documents contain it.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spyhop.llm.arrays import (
    CHUNK_BYTES,
    HASH_MULTIPLIER,
    hash_strings,
    lengths_to_offsets,
    serialize_columns,
    find_run_starts,
    split_words,
    iter_text_chunks,
    deserialize_columns,
)
from spyhop.llm.relays import route_to_next_hop, compute_hop_spans
from spyhop.llm.runtime import block_count, assign_block, ship_package
from spyhop.operators.lineage import collect_aggregates

_PACKET_SCHEMA = pa.schema(
    {"sender": pa.int64(), "stop": pa.int64(), "packet": pa.binary()}
)
_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "matches": pa.int64(),
        "prefix_length": pa.int32(),
        "shared": pa.list_(pa.int64()),
    }
)

_TEXT_BYTES_PER_BUCKET = 8 << 20

# Approximate cost of verifying one shingle of a candidate pair, relative to joining one prefix entry.
_VERIFICATION_COST = 0.1


class _BucketConfig(NamedTuple):
    """Shingle counts are aggregated in `buckets` hash ranges, ignoring the lowest `spare_bits` bits of the hash.

    A collision in the remaining bits only overestimates a shingle's frequency.
    """

    buckets: int
    spare_bits: int


def build_ordered_shingle_sets(
    documents_df: DataFrame, words: int, percent: int, max_matches: int
) -> DataFrame:
    """Return one row per document (`doc_id`, `text`) with its `id` and the `size` of its hashed shingle set.

    A document that shares at least `percent` percent of its shingles with other documents also gets a `digest` of
    the set, the `shared` shingles in ascending frequency order, how many of those form its prefix (`prefix_length`),
    and the number of `matches` that prefix guarantees. The remaining documents cannot reach the similarity threshold.
    """
    spark = documents_df.sparkSession
    ship_package(spark)
    texts_df = documents_df.select(
        F.col("doc_id").cast("long").alias("id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    texts_df = texts_df.where("id IS NOT NULL")
    text_bytes = (
        collect_aggregates(texts_df, size=F.sum(F.octet_length("text") + 100)).size or 0
    )
    num_buckets = block_count(
        spark, text_bytes, CHUNK_BYTES // 8, _TEXT_BYTES_PER_BUCKET
    )
    config = _BucketConfig(
        num_buckets, spare_bits=min(32, max(0, 57 - text_bytes.bit_length()))
    )
    first_span, *remaining_spans = compute_hop_spans(num_buckets)

    def count_shingles(block: pa.Table) -> pa.Table:
        keys = (
            np.sort(np.concatenate(list(_iter_shingle_sets(block, words))))
            >> config.spare_bits
        )
        starts = find_run_starts(keys)
        counts = np.diff(starts, append=len(keys))
        return _build_count_requests(
            block["block"][0].as_py(), keys[starts], counts, config, first_span
        )

    def order_shingles(block: pa.Table, responses: pa.Table) -> pa.Table:
        shingle_sets = list(_iter_shingle_sets(block, words))
        rows = zip(
            block["id"].to_pylist(),
            shingle_sets,
            _lookup_totals(
                [shingles >> config.spare_bits for shingles in shingle_sets], responses
            ),
        )
        return pa.Table.from_pylist(
            [_build_ordered_shingle_set(*row, percent, max_matches) for row in rows],
            _SHINGLE_SET_SCHEMA,
        )

    num_blocks = block_count(spark, text_bytes, CHUNK_BYTES // 8, CHUNK_BYTES)
    texts_by_block = texts_df.withColumn(
        "block", assign_block("id", num_blocks)
    ).groupBy("block")
    responses_df = _resolve_count_requests(
        texts_by_block.applyInArrow(count_shingles, from_arrow_schema(_PACKET_SCHEMA)),
        config,
        remaining_spans,
    )
    return texts_by_block.cogroup(responses_df.groupBy("sender")).applyInArrow(
        order_shingles, from_arrow_schema(_SHINGLE_SET_SCHEMA)
    )


def choose_required_matches(
    frequencies: np.ndarray, min_overlap: int, max_matches: int
) -> int:
    """Choose how many prefix tokens must match for a set, given its token frequencies in ascending order.

    Two sets with `min_overlap` tokens in common share m of their first size - min_overlap + m tokens. Each extra
    prefix token adds a join entry for every other set that contains it, but a candidate then needs m entries, so
    there are at most 1/m as many candidates as entries. Returns the m with the lowest estimated total cost.
    """
    join_entries = np.cumsum(frequencies - 1.0)[len(frequencies) - min_overlap :][
        :max_matches
    ]
    max_candidates = join_entries / np.arange(1, len(join_entries) + 1)
    return (
        int(
            np.argmin(
                join_entries + max_candidates * len(frequencies) * _VERIFICATION_COST
            )
        )
        + 1
    )


def _iter_shingle_sets(block: pa.Table, words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    A text with fewer than `words` words has a single shingle, and an empty text has none.
    """
    texts = block["text"].combine_chunks()
    for chunk in iter_text_chunks(texts):
        tokenized = split_words(pc.ascii_lower(texts[chunk]))
        word_hashes = hash_strings(tokenized.distinct)[tokenized.codes]
        shingles = word_hashes.copy()
        for shift in range(1, words):
            shingles *= HASH_MULTIPLIER
            shingles[:-shift] += word_hashes[shift:]
        for start, end in pairwise(tokenized.offsets.tolist()):
            if end - start >= words:
                doc_shingles = np.sort(shingles[start : end - words + 1])
                yield doc_shingles[find_run_starts(doc_shingles)]
            else:
                yield np.array(
                    (
                        [xxhash.xxh3_64_intdigest(word_hashes[start:end])]
                        if end > start
                        else []
                    ),
                    np.uint64,
                )


def _build_count_requests(
    sender: int, keys: np.ndarray, counts: np.ndarray, config: _BucketConfig, span: int
) -> pa.Table:
    """Split sorted keys and their counts into one packet per next hop on the route to their buckets."""
    next_hops = route_to_next_hop(
        (keys >> (32 - config.spare_bits)) * config.buckets >> 32, sender, span
    )
    packets = []
    for start, end in pairwise([*find_run_starts(next_hops).tolist(), len(keys)]):
        packet = serialize_columns(
            [np.diff(keys[start:end], prepend=np.uint64(0)), counts[start:end]]
        )
        packets.append(
            {"sender": sender, "stop": int(next_hops[start]), "packet": packet}
        )
    return pa.Table.from_pylist(packets, _PACKET_SCHEMA)


def _resolve_count_requests(
    requests_df: DataFrame, config: _BucketConfig, remaining_spans: list[int]
) -> DataFrame:
    """Return one response per request packet, holding the totals of its keys across all packets."""
    requests_by_hop = requests_df.groupBy("stop")
    schema = from_arrow_schema(_PACKET_SCHEMA)

    def sum_counts(requests: pa.Table) -> pa.Table:
        keys, counts = _decode_requests(requests)
        inverse = np.unique(np.concatenate(keys), return_inverse=True)[1]
        return _build_count_responses(
            requests,
            _split_like(np.bincount(inverse, counts).astype(np.int64)[inverse], keys),
        )

    def forward_requests(requests: pa.Table) -> pa.Table:
        keys, counts = _decode_requests(requests)
        unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        partial_sums = np.bincount(inverse, counts).astype(np.int64)
        return _build_count_requests(
            requests["stop"][0].as_py(),
            unique_keys,
            partial_sums,
            config,
            remaining_spans[0],
        )

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_count_responses(
            requests, _lookup_totals(_decode_requests(requests)[0], responses)
        )

    if not remaining_spans:
        return requests_by_hop.applyInArrow(sum_counts, schema)
    responses_df = _resolve_count_requests(
        requests_by_hop.applyInArrow(forward_requests, schema),
        config,
        remaining_spans[1:],
    )
    return requests_by_hop.cogroup(responses_df.groupBy("sender")).applyInArrow(
        relay_responses, schema
    )


def _decode_requests(requests: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the keys of each packet and the concatenated counts of all packets."""
    packets = [deserialize_columns(packet) for packet in requests["packet"].to_pylist()]
    return [np.cumsum(deltas) for deltas, _ in packets], np.concatenate(
        [counts for _, counts in packets]
    )


def _build_count_responses(requests: pa.Table, totals: list[np.ndarray]) -> pa.Table:
    return pa.table(
        [
            requests["sender"],
            requests["stop"],
            [serialize_columns([packet_totals]) for packet_totals in totals],
        ],
        schema=_PACKET_SCHEMA,
    )


def _lookup_totals(keys: list[np.ndarray], responses: pa.Table) -> list[np.ndarray]:
    """Look up the totals for each array of keys in the responses to a request for all their distinct keys."""
    totals = [
        deserialize_columns(packet)[0]
        for packet in responses.sort_by("stop")["packet"].to_pylist()
    ]
    inverse = np.unique(np.concatenate(keys), return_inverse=True)[1]
    return _split_like(np.concatenate([np.empty(0, np.uint64), *totals])[inverse], keys)


def _split_like(values: np.ndarray, arrays: list[np.ndarray]) -> list[np.ndarray]:
    return np.split(values, lengths_to_offsets([len(array) for array in arrays])[1:-1])


def _build_ordered_shingle_set(
    doc_id: int,
    shingles: np.ndarray,
    frequencies: np.ndarray,
    percent: int,
    max_matches: int,
) -> dict:
    size = len(shingles)
    num_shared = np.count_nonzero(frequencies > 1)
    min_overlap = (percent * size + 99) // 100
    if not size or num_shared < min_overlap:
        return {"id": doc_id, "size": size}
    order = np.argsort(frequencies, kind="stable")
    required_matches = choose_required_matches(
        frequencies[order], min_overlap, max_matches
    )
    return {
        "id": doc_id,
        "size": size,
        "digest": xxhash.xxh3_128_digest(shingles),
        "matches": required_matches,
        "prefix_length": num_shared - min_overlap + required_matches,
        "shared": shingles[order[size - num_shared :]].view(np.int64),
    }
