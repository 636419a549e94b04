"""Spark runtime helpers for the corpus operators: shipping code to executors, block sizing and shuffle cleanup."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from math import ceil
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.folders import Folder
from spyhop.llm.arrays import CHUNK_BYTES
from spyhop.session import temporary_settings

_contexts_with_package = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers without installing it on every node."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = Folder.scratch(spark, "library", scoped=False)
    folder.write("spyhop-library.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri()}/spyhop-library.zip")
    # Share one allocator between Arrow and NumPy so that each can reuse memory freed by the other.
    spark.sparkContext.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    _contexts_with_package.add(spark.sparkContext)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete shuffle files when each action finishes instead of waiting for garbage collection."""
    return temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, cap Arrow batches at about `CHUNK_BYTES`. Both the JVM and Python hold a batch off-heap."""
    return temporary_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES)}
    )


def block_count(
    spark: SparkSession, total_size: int, min_block_size: int, max_block_size: int
) -> int:
    """Return the number of blocks to split `total_size` into: two per core, subject to the block size limits."""
    return max(
        ceil(total_size / max_block_size),
        min(2 * spark.sparkContext.defaultParallelism, total_size // min_block_size),
        1,
    )


def assign_block(key: Column | str, num_blocks: int) -> Column:
    """Return the block id for `key` by hash partitioning."""
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().int % 10**12}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `df` as a top-level column, overwriting existing columns of the same name."""
    temp_col = temp_column_name("record")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def map_text_batches(
    df: DataFrame,
    text: Column | str,
    batch_fn: Callable[[Iterator[pa.Array]], Iterator[dict]],
    output_schema: str,
) -> DataFrame:
    """Add the columns in `output_schema` to `df` using `batch_fn`, which yields a dict of arrays per batch of texts.

    Only the text column is sent to the Python workers, with nulls replaced by empty strings.
    """
    ship_package(df.sparkSession)

    def compute_struct_arrays(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in batch_fn(batches):
            yield pa.record_batch(columns).to_struct_array()

    # Marked nondeterministic only so that a filter on the result does not evaluate the UDF twice.
    batch_udf = F.arrow_udf(compute_struct_arrays, output_schema).asNondeterministic()
    return with_struct_fields(df, batch_udf(F.coalesce(text, F.lit(""))))
