"""Equi-joins that stay eligible for the skew join optimization of adaptive query execution (AQE)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's bitmaps have 2**15 bits. With three bits set per key, the false positive rate is about 1%.
_KEYS_PER_BITMAP = 2_500
# Caps the Bloom filter at 32 MB. Beyond 20 million keys it saturates and the false positive rate rises.
_MAX_BITMAPS = 8_192
# Below this row count, shuffling the rows is faster than checking them for duplicate keys.
_FEW_ROWS = 50_000


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join `lookup` to `facts`, whose join keys may be heavily skewed.

    Spark broadcasts `lookup` if it is below the broadcast threshold. Otherwise it shuffles both sides and AQE
    splits skewed partitions, but only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. A plain join combined with an aggregation on the same key violates this,
    leaving the hot key in a single task. A null-safe comparison shuffles on derived keys that no aggregation or
    window shares, so partitions can still be split. The exception is two consecutive such joins on the same
    keys; combine their lookups first.

    `how` is `inner`, `left`, `semi` or `anti`. Null keys match each other only if `match_nulls` is set.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in keys}
    if not match_nulls:
        lookup = lookup.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return facts.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(table: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `table` whose key is in `lookup`. `table` is not shuffled if `lookup` is small."""
    return join_lookup(table, lookup.select(*keys), keys, "semi", match_nulls=True)


def anti_join(table: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `table` whose key is not in `lookup`."""
    return join_lookup(table, lookup.select(*keys), keys, "anti", match_nulls=True)


def split_by_keys(
    table: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    expected_keys: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split `table` into rows whose key is definitely not in `lookup` and rows whose key may be.

    The keys of `lookup` are broadcast as a Bloom filter of bounded size, so `table` is never shuffled, however
    large `lookup` is. False positives are deterministic for a given `lookup`. Unless `expected_keys` is given,
    `lookup` is counted eagerly; an underestimate only raises the false positive rate. The keys must have the same
    types on both sides, and nulls match each other.
    """
    key_count = lookup.count() if expected_keys is None else expected_keys
    return _split_by_hashes(table, keys, _select_key_hashes(lookup, keys), key_count)


def split_by_duplicate_keys(
    rows: DataFrame, other_rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose key is definitely unique across `rows` and `other_rows`, and possible duplicates.

    Only 64-bit key hashes are shuffled. The duplicate hashes form a Bloom filter, as in `split_by_keys`.
    """
    row_count = rows.count()
    if row_count < _FEW_ROWS:
        return rows.limit(0), rows
    duplicate_hashes = (
        _select_key_hashes(rows, keys)
        .union(_select_key_hashes(other_rows, keys))
        .groupBy("_hash")
        .count()
        .filter("count > 1")
    )
    return _split_by_hashes(rows, keys, duplicate_hashes, row_count)


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def _select_key_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.selectExpr(f"{_key_hash_sql(keys)} AS _hash")


def _split_by_hashes(
    table: DataFrame, keys: Sequence[str], hashes: DataFrame, max_hashes: int
) -> tuple[DataFrame, DataFrame]:
    num_bitmaps = min(max_hashes // _KEYS_PER_BITMAP + 1, _MAX_BITMAPS)

    def bitmap_index(key_hash: str) -> Column:
        # Avoid modulo: it is nullable, and Spark's null check would stop `hashes` from sharing work with other stages.
        return F.expr(
            f"shiftright(shiftrightunsigned({key_hash}, 45) * {num_bitmaps}, 19)"
        )

    def bit_positions(key_hash: str) -> list[str]:
        return [
            f"(shiftright({key_hash}, {shift}) & {2**15 - 1})" for shift in (0, 15, 30)
        ]

    bitmaps = (
        hashes.selectExpr(
            "_hash", f"explode(array({', '.join(bit_positions('_hash'))})) AS _bit"
        )
        .groupBy(bitmap_index("_hash").alias("_bitmap_number"))
        .agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))
    )
    is_set_sql = "getbit(int(conv(hex(substring(_bitmap, int({0} DIV 8) + 1, 1)), 16, 10)), int({0} % 8)) = 1"
    key_hash = _key_hash_sql(keys)
    might_contain = (bitmap_index(key_hash) == F.col("_bitmap_number")) & F.expr(
        " AND ".join(map(is_set_sql.format, bit_positions(key_hash)))
    )
    unmatched, candidates = (
        table.join(F.broadcast(bitmaps), might_contain, how) for how in ("anti", "semi")
    )
    return unmatched, candidates
