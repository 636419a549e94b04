"""Parse feed pages into typed records: routing by entity, type conversion, defaults and validation, in one pass."""

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spyhop.entities import EPOCH, JSON, STRING, Entity, Field
from spyhop.functions import variants
from spyhop.functions.parsing import parse_as
from spyhop.operators.lineage import materialize_wide
from spyhop.operators.upsert import arrival
from spyhop.sources.pages import PAGE_COLUMNS, classify_pages

REJECT_COLUMNS = (
    "page_id",
    "record_pos",
    "entity",
    "reason",
    "record_id",
    "context",
    "payload",
    "fetched_at",
)

# The years 1 to 9999 in epoch seconds.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799

# Small enough for a task to sort in memory.
_RECORDS_PER_GROUP = 100_000


def validate_pages(
    pages: DataFrame, entities: Sequence[Entity], *, stop_at_end: bool = True
) -> DataFrame:
    """Validate every record of `pages`, and materialize the result to shared storage for downstream steps.

    The result has one row per record on a page that is read, and one row with a null `record_pos` for every
    other page. In addition to the page columns and `status`, it contains:

    - one struct per entity, named after its feed, with the typed row;
    - `reason`, null unless the record is rejected or the page failed;
    - `record_id` and `context`, which identify the record for troubleshooting;
    - `payload`, the full JSON of the rejected record or failed page.
    """
    validated = validate_records(
        classify_pages(pages, stop_at_end=stop_at_end), entities
    )
    return materialize_wide(validated.drop("record"), _RECORDS_PER_GROUP)


def validate_records(
    classified_pages: DataFrame, entities: Sequence[Entity]
) -> DataFrame:
    """Build the query plan for `validate_pages`, retaining each `record` as VARIANT.

    Materialize the result before filtering: predicate pushdown into these projections repeats the whole conversion.
    """
    records = classified_pages.selectExpr(
        *PAGE_COLUMNS,
        "status",
        "failed_body",
        "posexplode_outer(IF(status = 'read', records, NULL)) AS (record_pos, record)",
    )
    routed = records.selectExpr(
        "*",
        *(
            f"IF(entity = '{entity.feed}', {variants.members('record', entity.feed_keys)}, NULL) AS {_raw_value_expr(entity)}"
            for entity in entities
        ),
    )
    typed = routed.selectExpr(
        "*", *(f"{_typed_row_expr(entity)} AS {entity.feed}" for entity in entities)
    )

    def case_by_entity(build_expr, otherwise: str = "NULL") -> str:
        branches = " ".join(
            f"WHEN '{entity.feed}' THEN {build_expr(entity)}" for entity in entities
        )
        return f"CASE entity {branches} ELSE {otherwise} END"

    reason = f"""
        CASE WHEN status = 'failed' THEN 'failed_page'
             WHEN record_pos IS NOT NULL THEN {case_by_entity(_reject_reason_expr, "'unknown_entity'")} END
    """
    return typed.selectExpr("*", f"{reason} AS reason").selectExpr(
        *PAGE_COLUMNS,
        "status",
        "record_pos",
        "record",
        *(entity.feed for entity in entities),
        "reason",
        f"{case_by_entity(lambda entity: f'{entity.feed}.{entity.id_column}')} AS record_id",
        f"IF(reason IS NULL, NULL, {case_by_entity(_reject_context_expr)}) AS context",
        f"IF(reason IS NULL, NULL, coalesce(failed_body, {variants.to_json_string('record')})) AS payload",
    )


def validate_feed(
    pages: DataFrame, entity: Entity, *, stop_at_end: bool = True
) -> DataFrame:
    """Run `validate_pages` on the pages of one entity, ignoring all others."""
    return validate_pages(
        filter_pages_by_entity(pages, entity), [entity], stop_at_end=stop_at_end
    )


def filter_pages_by_entity(pages: DataFrame, *entities: Entity) -> DataFrame:
    return pages.filter(F.col("entity").isin(*(entity.feed for entity in entities)))


def get_accepted_records(validated: DataFrame, entity: Entity) -> DataFrame:
    """Return the entity's accepted records in its table schema, plus an `arrival` column."""
    accepted = validated.filter(
        f"entity = '{entity.feed}' AND record_pos IS NOT NULL AND reason IS NULL"
    )
    return accepted.select(
        f"{entity.feed}.*",
        arrival("fetched_at", "page_id", "record_pos").alias("arrival"),
    )


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return rejected records and failed pages. Failed pages have a null `record_pos`."""
    return validated.filter("reason IS NOT NULL").select(*REJECT_COLUMNS)


def count_records_per_page(validated: DataFrame) -> DataFrame:
    """Return one row per page with its `status` and its `received` and `rejected` record counts."""
    return validated.groupBy(*PAGE_COLUMNS, "status").agg(
        F.count("record_pos").alias("received"),
        F.count_if(F.expr("record_pos IS NOT NULL AND reason IS NOT NULL")).alias(
            "rejected"
        ),
    )


def _raw_value_expr(entity: Entity, field: Field | None = None) -> str:
    """Return SQL for the struct of a record's raw values under the entity's feed keys, or for one of its fields."""
    return f"sent_{entity.feed}" + (f".`{field.feed_key}`" if field else "")


def _typed_row_expr(entity: Entity) -> str:
    values = ", ".join(
        f"'{field.name}', {_typed_value_expr(entity, field)}" for field in entity.fields
    )
    return f"IF({_raw_value_expr(entity)} IS NULL, NULL, named_struct({values}))"


def _typed_value_expr(entity: Entity, field: Field) -> str:
    """Return SQL for a column's typed value, which is null if the raw value is malformed."""
    if field.derived:
        return _render_template(entity, field.derived)
    raw_value = _raw_value_expr(entity, field)
    if field.if_blank:
        return f"IF({_is_blank(raw_value)}, {_render_template(entity, field.if_blank)}, {_convert_raw_value(raw_value, field)})"
    if field.default is not None:
        return f"IF({raw_value} IS NULL, {field.default}, {_convert_raw_value(raw_value, field)})"
    return _convert_raw_value(raw_value, field)


def _convert_raw_value(raw_value: str, field: Field) -> str:
    if field.kind == STRING:
        return variants.to_id_string(raw_value)
    if field.kind == JSON:
        return variants.to_json_if_nonempty(raw_value)
    value = parse_as(variants.to_plain_string(raw_value), field.sql_type)
    if field.kind == EPOCH:
        is_valid_epoch = f"{variants.json_type(raw_value)} = 'number' AND {value} BETWEEN {_MIN_EPOCH_SECONDS} AND {_MAX_EPOCH_SECONDS}"
        return f"IF({is_valid_epoch}, {value}, NULL)"
    return value


def _render_template(entity: Entity, template: str) -> str:
    names = [name for _, name, _, _ in Formatter().parse(template) if name]
    return template.format(
        **{name: _typed_value_expr(entity, entity.field(name)) for name in names}
    )


def _is_blank(raw_value: str) -> str:
    return f"coalesce({variants.to_plain_string(raw_value)}, '') = ''"


def _is_malformed(entity: Entity, field: Field) -> str:
    """Return a SQL predicate that is true if a column is null after conversion although its raw value is present."""
    raw_value = _raw_value_expr(entity, field)
    if field.if_blank:
        is_missing = _is_blank(raw_value)
    elif field.kind == EPOCH:
        # A trade may omit its timestamp, but an explicit null is malformed.
        is_missing = f"{raw_value} IS NULL"
    else:
        is_missing = f"{raw_value} IS NULL OR is_variant_null({raw_value})"
    return f"{entity.feed}.`{field.name}` IS NULL AND NOT ({is_missing})"


def _reject_reason_expr(entity: Entity) -> str:
    malformed_checks = [
        _is_malformed(entity, field)
        for field in entity.fields
        if field.feed_key and field.kind != JSON
    ]
    is_unparsed_object = f"startswith({variants.to_json_string('record')}, '{{')"
    return f"""
        CASE WHEN {_raw_value_expr(entity)} IS NULL THEN IF({is_unparsed_object}, 'malformed_value', 'not_object')
             WHEN {" OR ".join(malformed_checks)} THEN 'malformed_value'
             WHEN {" OR ".join(f"{entity.feed}.{key} IS NULL" for key in entity.keys)} THEN 'null_key' END
    """


def _reject_context_expr(entity: Entity) -> str:
    text = variants.to_id_string(
        _raw_value_expr(entity, entity.field(entity.context_column))
    )
    return f"left({text}, {entity.context_length})" if entity.context_length else text
