"""Pack tokenized documents into fixed-length training sequences with little padding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spyhop.llm.arrays import lengths_to_offsets, spread, iter_text_chunks
from spyhop.llm.pack_plan import Pack, plan_packs
from spyhop.llm.runtime import (
    temp_column_name,
    eager_shuffle_cleanup,
    ship_package,
    small_arrow_batches,
)
from spyhop.llm.tokenization import Encoder, broadcast_tokenizer
from spyhop.operators.lineage import materialize
from spyhop.operators.ranking import with_row_number

MAX_SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1

_SLOT_COLUMNS = ("length", "first", "count", "per_sequence", "sequence", "offset")


def tokenize_and_split(
    documents: DataFrame,
    window: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize `documents` (`doc_id`, `text`), append `eos_id` to each, and split those longer than `window` tokens.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and `ids`
    (token ids as little-endian uint32). A null or empty text produces only the EOS token. Each row is treated as a
    separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer.value)
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                yield _build_piece_batch(
                    batch["doc_id"][chunk],
                    encoder.encode(batch["text"][chunk]),
                    window,
                    eos_id,
                )

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        tokenize_partition,
        f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, window: int = MAX_SEQUENCE_LENGTH, max_depth: int = 3
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row of `pieces` (`doc_id`, `start`, `length`).

    Only the length histogram is collected to the driver. The resulting plan gives the number of pieces of each length
    per slot, and a distributed sort assigns pieces to slots regardless of skew in the lengths.
    Ties on length are broken by `doc_id` and `start`, and duplicate rows each get their own position. Other columns
    are preserved, but existing `sequence_id` and `offset` columns are overwritten. Empty input returns no rows.
    Raises ValueError if a length is null or outside 1 to `window`.
    """
    spark = pieces.sparkSession
    with small_arrow_batches(spark):
        pieces = materialize(pieces)
    valid_length = F.when(F.col("length").between(1, window), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {window}"
        )

    row_number_col = temp_column_name("number")
    slot_col = temp_column_name("slot")
    slots = spark.createDataFrame(
        _build_slot_table(plan_packs(histogram, window, max_depth))
    ).select(F.struct("*").alias(slot_col))
    with eager_shuffle_cleanup(spark):
        numbered = with_row_number(
            pieces, ["length", "doc_id", "start"], row_number_col
        )
    index_in_slot = f"({row_number_col} - {slot_col}.first)"
    join_condition = F.expr(
        f"length = {slot_col}.length AND {index_in_slot} BETWEEN 0 AND {slot_col}.count - 1"
    )
    # Safe to broadcast: the slot count depends only on the window (a few thousand for 2,048 tokens).
    assigned = numbered.join(F.broadcast(slots), join_condition)
    return assigned.withColumns(
        {
            "sequence_id": F.expr(
                f"{slot_col}.sequence + {index_in_slot} DIV {slot_col}.per_sequence"
            ),
            "offset": F.expr(
                f"{slot_col}.offset + {index_in_slot} % {slot_col}.per_sequence * length"
            ),
        }
    ).drop(row_number_col, slot_col)


def assemble_sequences(
    packed: DataFrame, window: int = MAX_SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per packed sequence: `ids` padded to `window`, `n_tokens`, and the positions of its `pieces`."""
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    padding = F.lit(pad_id.to_bytes(4, "little") * window)
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        F.substring(F.concat(ids, padding), 1, 4 * window).alias("ids"),
        "n_tokens",
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, window: int, eos_id: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], eos_id).astype(
        "<u4", copy=False
    )
    doc_tokens = np.diff(offsets) + 1
    doc_indices, piece_indices = spread((doc_tokens + window - 1) // window)
    lengths = np.minimum(doc_tokens[doc_indices] - piece_indices * window, window)
    buffers = [
        None,
        pa.py_buffer((4 * lengths_to_offsets(lengths)).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": piece_indices * window,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )


def _build_slot_table(packs: list[Pack]) -> pa.Table:
    """Build one slot per run of each pack, covering `count` of the length-sorted pieces from row number `first`."""
    slots, sequence_id = [], 0
    for pack in packs:
        offset = 0
        for length, num_pieces in pack.runs:
            count = num_pieces * pack.repeats
            slots.append(
                dict(
                    length=length,
                    count=count,
                    per_sequence=num_pieces,
                    sequence=sequence_id,
                    offset=offset,
                )
            )
            offset += length * num_pieces
        sequence_id += pack.repeats
    slots.sort(key=lambda slot: slot["length"])
    first_row_number = 1
    for slot in slots:
        slot["first"] = first_row_number
        first_row_number += slot["count"]
    return pa.Table.from_pylist(
        slots, pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    )
