"""Column expressions that locate and replace text spans. Offsets are 0-based code points, with exclusive ends."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once where Spark would re-evaluate it for each array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def locate_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`, which must not match the empty string.

    Each match has its `start`, `end` and `value`, plus the text `before` and `after` it up to the adjacent match.
    """

    def build_matches(parts: Column) -> Column:
        gaps, values = parts["gaps"], parts["values"]
        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            _cumulative_scan(strides, lambda acc, stride: acc + stride),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    values = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        F.struct(F.split(text, pattern).alias("gaps"), values.alias("values")),
        build_matches,
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace `spans`, which must be sorted by `start`, in `text`. Overlapping spans are merged into the first."""

    def rebuild_text(bindings: Column) -> Column:
        characters = bindings["characters"]
        covered_until = bindings["covered"]

        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        parts = F.transform(
            bindings["spans"],
            lambda span, i: F.when(
                span["start"] >= covered_until[i],
                F.concat(
                    slice_text(covered_until[i], span["start"]), replacement(span)
                ),
            ),
        )
        return F.concat(
            F.array_join(parts, ""),
            slice_text(F.element_at(covered_until, -1), F.size(characters)),
        )

    # A character array is indexed in constant time, whereas substring scans from the start of the text.
    covered_until = F.array_prepend(
        _cumulative_scan(spans["end"], lambda acc, end: F.greatest(acc, end)), 0
    )
    bindings = F.struct(
        F.split(text, "").alias("characters"),
        spans.alias("spans"),
        covered_until.alias("covered"),
    )
    return F.when(F.size(spans) > 0, let(bindings, rebuild_text)).otherwise(text)


def _cumulative_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of non-negative integers.

    Appending copies the array, so long arrays are scanned in chunks.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_chunks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_SCAN_CHUNK_SIZE)
        )
        return F.transform(
            starts, lambda start: F.slice(items, start, _SCAN_CHUNK_SIZE)
        )

    def scan_chunks(chunks: Column) -> Column:
        running_totals = scan(
            F.transform(chunks, lambda chunk: F.aggregate(chunk, F.lit(0), combine)),
            F.lit(0),
        )
        initial_values = F.slice(running_totals, 1, F.size(chunks))
        return F.flatten(
            F.zip_with(
                chunks,
                initial_values,
                lambda chunk, initial: F.slice(
                    scan(chunk, initial), 2, _SCAN_CHUNK_SIZE
                ),
            )
        )

    return let(let(numbers, split_into_chunks), scan_chunks)
