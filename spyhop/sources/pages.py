"""Parse raw feed pages and classify which of them a load should read.

A page body is a JSON array of records, or an object with that array under `data`. An object without `data` is an
empty page. Anything else is a failed page, which has no records and never marks the end of a poll.
"""

import json
import re
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spyhop.defaults import PAGE_SIZE
from spyhop.functions import variants
from spyhop.operators.joins import join_lookup, split_by_keys
from spyhop.operators.lineage import materialize, materialize_wide, repartition_if_small
from spyhop.session import temporary_settings

POLL_KEY = ("entity", "poll_id")
PAGE_COLUMNS = ("page_id", *POLL_KEY, "page_offset", "fetched_at")

# Keep the last value of a duplicate JSON key. Spark only exposes this as a session setting, not a function option.
_ALLOW_DUPLICATE_KEYS_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Spark rejects valid JSON with a key over 50,000 characters, a much longer string, or over 1,000 nesting levels.
_MAY_EXCEED_PARSER_LIMITS = (
    r"octet_length(failed_body) > 50000 OR regexp_count(failed_body, r'[\[{]') > 990"
)

# Limit memory use: a full page is about 100 kB once parsed, and Spark would otherwise decode 4,096 per batch.
_PAGES_PER_ROW_GROUP = 256


def parse_pages(pages: DataFrame, *, keep_records: bool = True) -> DataFrame:
    """Parse each page body once and materialize the result to shared storage.

    Alongside the page columns, each row has a unique ID (`landing`), `records` as an array of VARIANT, and
    `record_count`. For a failed page the last two are null and `failed_body` holds the body. A record that exceeds
    Spark's parser limits is kept as raw text (see `variants.wrap_raw_json`) without affecting other records.
    """
    columns = [*PAGE_COLUMNS, "landing", "array_size(records) AS record_count"]
    columns += [
        "IF(records IS NULL, body, NULL) AS failed_body",
        *(["records"] if keep_records else []),
    ]
    with temporary_settings(pages.sparkSession, _ALLOW_DUPLICATE_KEYS_SETTINGS):
        pages_with_id = pages.withColumn("landing", F.monotonically_increasing_id())
        parsed = materialize_wide(
            _parse_whole_body(pages_with_id).selectExpr(*columns), _PAGES_PER_ROW_GROUP
        )
        oversized = parsed.filter(_MAY_EXCEED_PARSER_LIMITS).withColumnRenamed(
            "failed_body", "body"
        )
        if oversized.isEmpty():
            return parsed
        reparsed = materialize_wide(
            _parse_by_record(oversized).selectExpr(*columns), _PAGES_PER_ROW_GROUP
        )
    return parsed.filter(f"({_MAY_EXCEED_PARSER_LIMITS}) IS NOT TRUE").unionByName(
        reparsed
    )


def classify_pages(
    pages: DataFrame, *, stop_at_end: bool = True, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Parse and deduplicate pages, and assign each a `status` of `failed`, `past_end` or `read`.

    A poll ends at the smallest offset of a successfully parsed page that is not full. Streams are unbounded, so they
    pass `stop_at_end=False`. Duplicates and poll ends are detected on the metadata columns alone, and only the
    flagged pages are joined back.
    """
    parsed = parse_pages(repartition_if_small(pages))
    metadata = parsed.select(
        "landing", "page_id", *POLL_KEY, "page_offset", "record_count"
    )
    duplicate_ids = (
        metadata.groupBy("page_id")
        .agg(F.min("landing").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = join_lookup(metadata, duplicate_ids, "page_id").filter(
        "landing > first"
    )
    flagged = duplicates.selectExpr("landing", "'copy' AS fate")
    if stop_at_end:
        end_offsets = (
            metadata.filter(F.col("record_count") < page_size)
            .groupBy(*POLL_KEY)
            .agg(F.min("page_offset").alias("last"))
        )
        past_end = (
            join_lookup(metadata, end_offsets, POLL_KEY)
            .filter("page_offset > last")
            .selectExpr("landing", "'past_end'")
        )
        flagged = (
            flagged.union(past_end).groupBy("landing").agg(F.min("fate").alias("fate"))
        )
    flagged = materialize(flagged)
    unflagged, candidates = split_by_keys(parsed, flagged, ["landing"])
    return (
        candidates.join(flagged, "landing", "left")
        .unionByName(unflagged, allowMissingColumns=True)
        .filter("fate IS DISTINCT FROM 'copy'")
        .withColumn(
            "status",
            F.expr("IF(record_count IS NULL, 'failed', coalesce(fate, 'read'))"),
        )
        .drop("landing", "fate")
    )


def _parse_whole_body(pages: DataFrame) -> DataFrame:
    extract = partial(variants.extract_json_path, "document")
    lacks_data = f"{extract('struct<any: boolean>')} IS NOT NULL AND {extract('variant', '.data')} IS NULL"
    records_sql = f"coalesce({extract('array<variant>')}, {extract('array<variant>', '.data')}, IF({lacks_data}, array(), NULL))"
    document_sql = variants.parse_wrapped_json(variants.protect_long_numbers("body"))
    return pages.withColumn("document", F.expr(document_sql)).withColumn(
        "records", F.expr(records_sql)
    )


def _parse_by_record(pages: DataFrame) -> DataFrame:
    record_sql = f"coalesce(try_parse_json({variants.protect_long_numbers('text')}), {variants.wrap_raw_json('text')})"
    pages_with_texts = pages.withColumn("texts", _extract_record_texts("body"))
    return pages_with_texts.withColumn(
        "records", F.expr(f"transform(texts, text -> {record_sql})")
    )


def _extract_record_texts(body_column: str) -> Column:
    """Return the raw JSON of each record in a page, or null for a failed page, using a parser with no size limits."""

    def split_top_level(text: str) -> list[str]:
        """Split a valid JSON array into its elements, or a valid JSON object into alternating keys and values."""
        items, depth, start = [], 0, 0
        for token in re.finditer(r'"(?:[^"\\]++|\\.)*+"|([\[{])|([\]}])|([,:])', text):
            if depth == 1 and token.lastindex in (2, 3):
                items.append(text[start : token.start()].strip())
            depth += (token.lastindex == 1) - (token.lastindex == 2)
            if depth == 1 and token.lastindex in (1, 3):
                start = token.end()
        return list(filter(None, items))

    def split_body(text: str) -> list[str] | None:
        try:
            # Keep numbers as strings. int() rejects NaN and Infinity, which are not valid JSON.
            document = json.loads(
                text, parse_int=str, parse_float=str, parse_constant=int
            )
        except (ValueError, RecursionError):
            return None
        if isinstance(document, dict):
            members = split_top_level(text)
            text = dict(
                zip(map(json.loads, members[::2]), members[1::2], strict=True)
            ).get("data", "[]")
        return split_top_level(text) if text.lstrip().startswith("[") else None

    def split_bodies(bodies: pa.Array) -> pa.Array:
        return pa.array(map(split_body, bodies.to_pylist()), pa.list_(pa.string()))

    return F.arrow_udf(split_bodies, "array<string>")(body_column)
