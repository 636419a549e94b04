"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), trained in Spark without pruning.

Texts are split on ASCII whitespace, A-Z are lowercased, and an end-of-sequence (EOS) token is appended. Each order
is counted with a shuffle on the n-gram hash. Counts are combined map-side, so even the most frequent n-gram costs
one entry per sending block. The tasks for each order write their sorted hash arrays and emit the input for the next
lower order.
"""

import json
import uuid
from collections.abc import Iterator
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spyhop.folders import Folder, resolve_output_location, scratch_scope
from spyhop.llm.arrays import (
    extend_hashes,
    hash_rows,
    hash_strings,
    flatten_lists,
    narrowed,
    lengths_to_offsets,
    serialize_columns,
    group_indices_by_label,
    find_run_starts,
    split_words,
    segment_sum,
    iter_text_chunks,
    deserialize_columns,
)
from spyhop.llm.hash_arrays import ShardedHashMap, MappedHashArrays
from spyhop.llm.relays import route_to_next_hop, compute_hop_spans
from spyhop.llm.runtime import (
    block_count,
    eager_shuffle_cleanup,
    ship_package,
    map_text_batches,
)
from spyhop.operators.lineage import collect_aggregates
from spyhop.operators.ranking import with_row_number

# Word ids start at 2 in descending order of frequency, which keeps shuffled n-grams small. Unknown words have id 0.
_BOS_ID = 1

# Words never contain whitespace, so the EOS token cannot collide with one.
_EOS_TOKEN = " "

# Below the highest order, each n-gram stores its adjusted count and four context statistics: the total count of its
# successors, and the number of successors with a count of 1, 2, and 3 or more.
_LOWER_ORDER_WIDTH = 5

# Count statistics per order: the number of n-grams with a count of 1, 2, 3, 4, and 5 or more, then the total count.
_COUNT_STATS_WIDTH = 6

_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_SHARD_SIZES = (100_000, 1_000_000)
_PACKET_SCHEMA = pa.schema(
    {"shard": pa.int64(), "packet": pa.binary(), "tally": pa.list_(pa.int64())}
)
_MANIFEST_FILE = "model.json"


class _ShuffleRoute(NamedTuple):
    """Routing parameters for one shuffle hop from `sender` towards a table with `shards` shards."""

    sender: int
    shards: int
    span: int


class LanguageModel(NamedTuple):
    """A trained model's table locations and summary statistics. Lists have one item per order, unigrams first."""

    train_tokens: int
    vocabulary_size: int
    vocabulary: ShardedHashMap
    ngrams: list[ShardedHashMap]
    tallies: list[list[int]]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LanguageModel":
        """Load the model most recently saved to `model_dir`."""
        model = cls(**json.loads(Folder(spark, model_dir).read(_MANIFEST_FILE)))
        return model._replace(
            vocabulary=ShardedHashMap(*model.vocabulary),
            ngrams=[ShardedHashMap(*table) for table in model.ngrams],
        )


def train_language_model(
    documents: DataFrame,
    order: int = 3,
    text: str = "text",
    model_dir: str | None = None,
) -> LanguageModel:
    """Count all n-grams of up to `order` tokens in the untruncated texts and save the model to `model_dir`.

    Without `model_dir`, the model is kept in shared scratch space until Spark stops. A null text is treated as empty
    and contributes only the EOS token. Duplicate rows are all counted, and other columns are ignored. If there are
    too few counts to estimate discounts, they default to 0.5, 1 and 1.5. A model trained on empty input assigns
    probability 1 to every token.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = documents.sparkSession
    ship_package(spark)
    folder = Folder(spark, resolve_output_location(spark, model_dir))
    texts = documents.select(F.coalesce(text, F.lit("")).alias("text"))
    with eager_shuffle_cleanup(spark):
        with scratch_scope():
            num_tokens, vocab_size, vocabulary = _build_vocabulary(texts, folder)
        ngrams = [
            _create_count_table(
                spark,
                folder,
                f"{n}-grams",
                min(num_tokens, 16 * vocab_size**n),
                1 if n == order else _LOWER_ORDER_WIDTH,
            )
            for n in range(1, order + 1)
        ]
        model = LanguageModel(
            num_tokens,
            vocab_size,
            vocabulary,
            ngrams,
            _count_ngrams(texts, vocabulary, ngrams),
        )
    folder.write(_MANIFEST_FILE, json.dumps(model._asdict()).encode())
    return model


def score_documents(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `score`, the log10 probability of each full text, and its per-token `perplexity` to `documents`.

    Also adds `n_tokens`, `n_known` (tokens seen in training) and `base_score`, the log10 probability under a unigram
    model with add-0.5 smoothing. All unknown words share one probability. A null text is treated as empty. All rows
    are preserved, including duplicates, and existing columns with these names are overwritten.
    Workers memory-map the model, so no shuffle or broadcast is needed.
    """
    for table in (model.vocabulary, *model.ngrams):
        table.share(documents.sparkSession)

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[dict]:
        vocabulary = model.vocabulary.open()
        ngrams = [table.open() for table in model.ngrams]
        for batch in batches:
            for chunk in iter_text_chunks(batch):
                yield _score_texts(batch[chunk], model, vocabulary, ngrams)

    score_schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
    return map_text_batches(documents, text, score_batches, score_schema)


def compute_discounts(tally: list[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2, and 3 or more from the counts-of-counts for 1 to 4 in `tally`."""
    if min(tally[:4]) == 0:
        return _FALLBACK_DISCOUNTS
    ratio = tally[0] / (tally[0] + 2 * tally[1])
    estimates = tuple(
        count - (count + 1) * ratio * tally[count] / tally[count - 1]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _create_count_table(
    spark: SparkSession, folder: Folder, name: str, entries: int, width: int
) -> ShardedHashMap:
    table_dir = folder / f"{name}-{uuid.uuid4().hex}"
    table_dir.make()
    return ShardedHashMap(
        table_dir.uri(), block_count(spark, entries, *_SHARD_SIZES), width
    )


def _add_shard_placeholders(rows: DataFrame, table: ShardedHashMap) -> DataFrame:
    """Append one placeholder row per shard, null except for `shard`, so that empty shards are still written."""
    return rows.unionByName(
        rows.sparkSession.range(0, table.shards, 1, 1).toDF("shard"),
        allowMissingColumns=True,
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the token offsets of the texts."""
    words = split_words(pc.ascii_lower(texts))
    hashes = np.append(
        hash_strings(words.distinct), hash_strings(pa.array([_EOS_TOKEN]))
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    return hashes, codes, words.offsets + np.arange(len(words.offsets))


def _build_vocabulary(
    texts: DataFrame, folder: Folder
) -> tuple[int, int, ShardedHashMap]:
    """Build the vocabulary. Return the token count, the vocabulary size and a map from token hash to id and count."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                hashes, codes, _ = _tokenize(batch["text"][chunk])
                yield pa.record_batch(
                    {"hash": hashes.view(np.int64), "n": np.bincount(codes)}
                )

    counts = (
        texts.mapInArrow(count_tokens, "hash long, n long")
        .groupBy("hash")
        .agg(F.sum("n").alias("n"))
    )
    ranked = with_row_number(counts, [F.desc("n"), "hash"], "rank")
    totals = collect_aggregates(ranked, tokens=F.sum("n"), distinct=F.count("*"))
    table = _create_count_table(
        texts.sparkSession, folder, "vocabulary", totals.distinct, 2
    )

    def write_vocabulary_shard(key: tuple, words: pa.Table) -> pa.Table:
        hashes, ranks, counts = (
            words[name].drop_null().to_numpy() for name in ("hash", "rank", "n")
        )
        sort_order = np.argsort(hashes.view(np.uint64))
        table.write_shard(
            key[0].as_py(),
            hashes.view(np.uint64)[sort_order],
            [ranks[sort_order] + _BOS_ID, counts[sort_order]],
        )
        return pa.table({"shard": [key[0]]})

    unsigned_remainder = f"pmod(pmod(hash, {table.shards}) + IF(hash < 0, {2**64 % table.shards}, 0), {table.shards})"
    sharded = _add_shard_placeholders(
        ranked.withColumn("shard", F.expr(unsigned_remainder)), table
    )
    sharded.groupBy("shard").applyInArrow(write_vocabulary_shard, "shard long").count()
    table.share(texts.sparkSession)
    return totals.tokens or 0, totals.distinct, table


def _pad_with_bos(
    ids: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with BOS ids so every token has a full context. Return the padded ids and token positions."""
    padded = np.insert(ids, np.repeat(offsets[:-1], order - 1), _BOS_ID)
    return padded, np.flatnonzero(padded != _BOS_ID)


def _count_ngrams(
    texts: DataFrame, vocabulary: ShardedHashMap, tables: list[ShardedHashMap]
) -> list[list[int]]:
    """Write the n-gram table for each order, highest first, and return the count statistics per order."""
    order = len(tables)
    schema = from_arrow_schema(_PACKET_SCHEMA)
    spans = [compute_hop_spans(table.shards) for table in tables]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_map = vocabulary.open()
        route = _ShuffleRoute(
            TaskContext.get().partitionId(), tables[-1].shards, spans[-1][0]
        )
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                hashes, codes, offsets = _tokenize(batch["text"][chunk])
                ids, positions = _pad_with_bos(
                    vocab_map.lookup(hashes)[0].take(codes), offsets, order
                )
                ngrams = [ids[positions - lag] for lag in reversed(range(order))]
                packets = _partition_ngrams(
                    ngrams, [np.ones(len(positions), np.uint8)], route
                )
                yield pa.RecordBatch.from_pylist(list(packets), _PACKET_SCHEMA)

    def combine_packets(packets: DataFrame, length: int, span: int) -> DataFrame:
        def combine_group(key: tuple, received: pa.Table) -> pa.Table:
            return _combine_and_forward(
                received,
                length,
                order,
                _ShuffleRoute(key[0].as_py(), tables[length - 1].shards, span),
            )

        return packets.groupBy("shard").applyInArrow(combine_group, schema)

    def reduce_packets(packets: DataFrame, length: int) -> DataFrame:
        def write_ngram_shard(key: tuple, received: pa.Table) -> pa.Table:
            lower_idx = max(length - 2, 0)
            return _write_shard(
                received,
                length,
                tables,
                _ShuffleRoute(
                    key[0].as_py(), tables[lower_idx].shards, spans[lower_idx][0]
                ),
            )

        return (
            _add_shard_placeholders(packets, tables[length - 1])
            .groupBy("shard")
            .applyInArrow(write_ngram_shard, schema)
        )

    packets = texts.mapInArrow(count_partition, schema)
    for length in range(order, 0, -1):
        for span in spans[length - 1][1:]:
            packets = combine_packets(packets, length, span)
        packets = reduce_packets(packets, length)
    sums = packets.agg(
        *(F.sum(F.col("tally")[i]) for i in range(order * _COUNT_STATS_WIDTH))
    ).collect()[0]
    return np.reshape(list(sums), (order, _COUNT_STATS_WIDTH)).tolist()


def _aggregate_ngram_counts(
    ngrams: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, list, list]:
    """Group by n-gram and return the sorted distinct hashes, their id columns and their summed count columns."""
    hashes = hash_rows(ngrams)
    sort_order = np.argsort(hashes)
    hashes = hashes.take(sort_order)
    starts = find_run_starts(hashes)
    first_indices = sort_order.take(starts)
    bounds = np.append(starts, len(sort_order))
    sums = [
        narrowed(np.diff(lengths_to_offsets(column.take(sort_order)).take(bounds)))
        for column in counts
    ]
    return hashes.take(starts), [column.take(first_indices) for column in ngrams], sums


def _partition_ngrams(
    ngrams: list[np.ndarray], counts: list[np.ndarray], route: _ShuffleRoute
) -> Iterator[dict]:
    """Yield one packet of aggregated n-grams per next hop, sorted by first id so that column can be delta-encoded."""
    hashes, ngrams, counts = _aggregate_ngram_counts(ngrams, counts)
    for next_hop, indices in group_indices_by_label(
        route_to_next_hop(hashes % np.uint64(route.shards), route.sender, route.span)
    ):
        indices = indices.take(np.argsort(ngrams[0].take(indices)))
        first_ids, *other_columns = (
            column.take(indices) for column in (*ngrams, *counts)
        )
        yield {
            "shard": next_hop,
            "packet": serialize_columns(
                [np.diff(first_ids.astype(np.int64), prepend=0), *other_columns]
            ),
        }


def _decode_packets(
    received: pa.Table, length: int
) -> Iterator[tuple[list[np.ndarray], list[np.ndarray]]]:
    """Decode packets and yield their id columns and count columns, first for n-grams and then for contexts."""
    packets = [
        deserialize_columns(packet).view(np.int64)
        for packet in received["packet"].drop_null().to_pylist()
    ]
    for packet in packets:
        np.cumsum(packet[0], out=packet[0])
    for width in (length + 1, length + _LOWER_ORDER_WIDTH - 1):
        matching_packets = [packet for packet in packets if len(packet) == width]
        columns = list(
            map(
                narrowed,
                np.concatenate(
                    [np.empty((width, 0), np.int64), *matching_packets], axis=1
                ),
            )
        )
        yield columns[:length], columns[length:]


def _sum_count_stats(received: pa.Table, order: int) -> np.ndarray:
    return (
        flatten_lists(received["tally"])
        .reshape(-1, order, _COUNT_STATS_WIDTH)
        .sum(axis=0)
    )


def _combine_and_forward(
    received: pa.Table, length: int, order: int, route: _ShuffleRoute
) -> pa.Table:
    rows = [
        {
            "shard": route.sender % route.shards,
            "tally": _sum_count_stats(received, order).ravel(),
        }
    ]
    for ngrams, counts in _decode_packets(received, length):
        rows += _partition_ngrams(ngrams, counts, route)
    return pa.Table.from_pylist(rows, _PACKET_SCHEMA)


def _write_shard(
    received: pa.Table,
    length: int,
    tables: list[ShardedHashMap],
    next_route: _ShuffleRoute,
) -> pa.Table:
    """Write one shard of `length`-grams, and emit their suffixes, their contexts and the running count statistics."""
    table = tables[length - 1]
    (hashes, ngrams, (counts,)), (context_hashes, _, context_stats) = starmap(
        _aggregate_ngram_counts, _decode_packets(received, length)
    )
    if table.width == 1:
        table.write_shard(next_route.sender, hashes, [counts])
    else:
        table.write_shard(
            next_route.sender,
            *_merge_ngram_and_context_counts(
                hashes, counts, context_hashes, context_stats
            ),
        )

    count_stats = _sum_count_stats(received, len(tables))
    count_stats[length - 1] = [
        *np.bincount(narrowed(np.minimum(counts, 5)), minlength=6)[1:],
        int(counts.sum()),
    ]
    rows = [
        {"shard": next_route.sender % next_route.shards, "tally": count_stats.ravel()}
    ]
    if length > 1:
        rows += _partition_ngrams(ngrams[1:], [np.ones_like(counts)], next_route)
        rows += _partition_ngrams(
            ngrams[:-1], [counts, counts == 1, counts == 2, counts >= 3], next_route
        )
    return pa.Table.from_pylist(rows, _PACKET_SCHEMA)


def _merge_ngram_and_context_counts(
    hashes: np.ndarray,
    counts: np.ndarray,
    context_hashes: np.ndarray,
    context_stats: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    merged = np.sort(np.concatenate([hashes, context_hashes]))
    merged = merged[find_run_starts(merged)]
    columns = np.zeros((_LOWER_ORDER_WIDTH, len(merged)), np.int64)
    columns[0, np.searchsorted(merged, hashes)] = counts
    columns[1:, np.searchsorted(merged, context_hashes)] = context_stats
    return merged, columns


def _score_texts(
    texts: pa.Array,
    model: LanguageModel,
    vocabulary: MappedHashArrays,
    tables: list[MappedHashArrays],
) -> dict:
    hashes, codes, offsets = _tokenize(texts)
    ids, frequencies = vocabulary.lookup(hashes)
    ids, positions = _pad_with_bos(ids.take(codes), offsets, len(tables))

    probabilities = np.full(len(ids), 1 / (model.vocabulary_size + 1))
    n1, n2, *n3_plus, total = model.tallies[0]
    context_stats = np.array([[total], [n1], [n2], [sum(n3_plus)]])
    hashes = np.zeros(len(ids), np.uint64)
    for table, count_stats in zip(tables, model.tallies):
        hashes = extend_hashes(np.roll(hashes, 1), ids)
        counts, *next_context_stats = table.lookup(hashes)
        discounts = np.array([0, *compute_discounts(count_stats)])
        mass = (
            sum(
                discount * num_successors
                for discount, num_successors in zip(discounts[1:], context_stats[1:])
            )
            * probabilities
        )
        mass += counts - discounts.take(narrowed(np.minimum(counts, 3)))
        np.divide(mass, context_stats[0], out=probabilities, where=context_stats[0] > 0)
        context_stats = [np.roll(column, 1) for column in next_context_stats]

    unigram_log_probs = np.log10(
        (frequencies + 0.5) / (model.train_tokens + 0.5 * (model.vocabulary_size + 1))
    )
    scores = segment_sum(np.log10(probabilities.take(positions)), offsets)
    return {
        "n_tokens": np.diff(offsets),
        "n_known": segment_sum((frequencies > 0).take(codes), offsets),
        "base_score": segment_sum(unigram_log_probs.take(codes), offsets),
        "score": scores,
        "perplexity": 10 ** (-scores / np.diff(offsets)),
    }
