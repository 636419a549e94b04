"""Read and write trade and market CSV files in the collectors' existing format.

Every file has a header, but fields are mapped by position. Quotes inside quoted fields are doubled, backslashes
are literal, empty fields are null, and timestamps are written in UTC+2 without a zone offset.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spyhop.entities import MARKETS, TIMESTAMP, TRADES, Entity, Field
from spyhop.folders import Folder
from spyhop.functions.parsing import parse_as, parse_local_timestamp
from spyhop.functions.times import HOUR

UTC_OFFSET_HOURS = 2

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default value would make NUL an escape character.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap their size.
_RECORDS_PER_FILE = 500_000

# Matches one field: quoted (with its closing quote), unquoted, or empty.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?+'

# Matches the folder that `unpack_archive` writes a file to, capturing the export id and time in epoch microseconds.
_UNPACKED_FOLDER_PATTERN = r"/export=(-?\d+)_(-?\d+)/[^/]+$"


@dataclass(frozen=True)
class CsvLayout:
    """A CSV file's `columns` in order. Columns not in the entity are written empty and ignored on read."""

    entity: Entity
    archive_table: str
    columns: tuple[str, ...]
    headings: Mapping[str, str] = field(default_factory=dict)
    with_milliseconds: tuple[str, ...] = ()


TRADE_CSV_LAYOUT = CsvLayout(TRADES, "trade_exports", tuple(TRADES.columns))

# Market export columns in file order, which differs from the table's column order.
MARKET_CSV_LAYOUT = CsvLayout(
    MARKETS,
    "market_exports",
    columns=(
        "id",
        "condition_id",
        "question_id",
        "market_slug",
        "description",
        "active",
        "closed",
        "archived",
        "accepting_orders",
        "enable_order_book",
        "end_date_iso",
        "game_start_time",
        "minimum_order_size",
        "minimum_tick_size",
        "maker_base_fee",
        "taker_base_fee",
        "seconds_delay",
        "fpmm_live",
        "neg_risk",
        "neg_risk_market_id",
        "notifications_enabled",
        "icon",
        "image",
        "updated_at",
        "market_id",
        "question",
        "created_at",
        "liquidity",
        "outcomes",
        "volume_num",
        "clob_token_ids",
    ),
    headings={"neg_risk": "+"},
    with_milliseconds=("updated_at",),
)


def write_csv(df: DataFrame, folder: str, layout: CsvLayout) -> None:
    """Write an entity's rows as a new folder of CSV files."""
    formatted_columns = [
        _format_column(name, layout).alias(layout.headings.get(name, name))
        for name in layout.columns
    ]
    df.select(*formatted_columns).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(folder)


def read_csv(spark: SparkSession, folder: str, layout: CsvLayout) -> DataFrame:
    """Read all CSV files under `folder` recursively, returning one row per record with the entity's typed columns.

    `reason` is null for a valid record and otherwise gives the validation error; `raw` is the record's text. `file`,
    `export_id` and `exported_at` identify its source, and `place` increases monotonically within a file.
    Files that were not unpacked from an archive use their path hash as the id and modification time as the timestamp.
    """
    # Spark's reader accepts a file that ends in an unclosed quote, and only exposes the raw text of malformed
    # records. Adding a spare column to the schema marks every valid record as too short, which makes its raw text
    # available for strict validation. A record that populates the spare column has too many fields.
    column_names = [*layout.columns, "_spare"]
    raw_df = (
        spark.read.schema(
            ", ".join(f"`{name}` string" for name in [*column_names, "_raw"])
        )
        .options(
            **_CSV_OPTIONS,
            multiLine=True,
            columnNameOfCorruptRecord="_raw",
            recursiveFileLookup=True,
        )
        .csv(str(folder))
    )

    parse_exprs = {
        column.name: _parse_column_sql(column) for column in layout.entity.fields
    }
    parse_failure_conditions = [
        f"`{name}` IS NOT NULL AND {expr} IS NULL"
        for name, expr in parse_exprs.items()
        if expr != f"`{name}`"
    ]
    record_pattern = (
        rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(layout.columns) - 1}}}\z"
    )
    reason_expr = f"""
        CASE WHEN _raw IS NULL OR _raw NOT RLIKE r'{record_pattern}' THEN 'broken_record'
             WHEN {" OR ".join(parse_failure_conditions)} THEN 'malformed_value' END
    """
    export_id, exported_micros = (
        f"try_cast(regexp_extract(_metadata.file_path, r'{_UNPACKED_FOLDER_PATTERN}', {group}) AS bigint)"
        for group in (1, 2)
    )
    return raw_df.selectExpr(
        "_metadata.file_path AS file",
        f"coalesce({export_id}, xxhash64(_metadata.file_path)) AS export_id",
        f"coalesce(timestamp_micros({exported_micros}), _metadata.file_modification_time) AS exported_at",
        # Each file is read sequentially by a single task, so this id follows record order within the file.
        "monotonically_increasing_id() AS place",
        *(f"{expr} AS `{name}`" for name, expr in parse_exprs.items()),
        f"{reason_expr} AS reason",
        f"""coalesce(_raw, to_csv(struct({", ".join(f"`{name}`" for name in column_names)}), map('escape', '"'))) AS raw""",
    )


def unpack_archive(exports: DataFrame) -> str:
    """Write each archive row (`export_id`, `exported_at`, `content`) to a file in a new folder and return its path."""
    folder = f"{Folder.scratch(exports.sparkSession, 'exports').location}/files"
    files = exports.selectExpr(
        "concat(export_id, '_', unix_micros(exported_at)) AS export", "content"
    )
    # Write cost depends on the number of files, which data size predicts poorly, so set the parallelism explicitly.
    num_partitions = max(
        exports.sparkSession.sparkContext.defaultParallelism, len(exports.inputFiles())
    )
    files.repartition(num_partitions, "export").write.partitionBy("export").text(folder)
    return folder


def _parse_column_sql(column: Field) -> str:
    quoted_name = f"`{column.name}`"
    return (
        parse_local_timestamp(quoted_name, UTC_OFFSET_HOURS)
        if column.kind == TIMESTAMP
        else parse_as(quoted_name, column.sql_type)
    )


def _format_column(name: str, layout: CsvLayout) -> Column:
    if name not in layout.entity.columns:
        return F.lit(None).cast("string")
    if layout.entity.field(name).kind != TIMESTAMP:
        return F.col(name)
    local_seconds = f"unix_seconds({name}) + {UTC_OFFSET_HOURS * HOUR}"
    local_timestamp = f"string(timestampadd(SECOND, {local_seconds}, TIMESTAMP_NTZ '1970-01-01 00:00:00'))"
    if name in layout.with_milliseconds:
        local_timestamp += (
            f" || format_string('.%03d', pmod(unix_millis({name}), 1000))"
        )
    return F.expr(local_timestamp)
