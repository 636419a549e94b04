"""Strict parsers from strings to typed values, shared by the JSON feeds and the CSV exports.

Each takes a SQL expression of type string and returns SQL that yields the parsed value, or null for invalid
input. Spark's own casts are too lenient: they read `2025` as a date, `yes` as true and `NaN` as a number.
The parsers build SQL strings because a feed has over a hundred fields, and one `selectExpr` is a single JVM call.
"""

# The exponent is bounded because even try_cast raises on exponents of nine or ten digits.
_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,4})?\z"
_INTEGER_PATTERN = r"^-?\d+\z"
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\z"
)
_LOCAL_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d(\.\d{1,6})?\z"


def parse_boolean(text: str) -> str:
    """Parse a boolean, accepting only `true` or `false`."""
    return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"


def parse_decimal(text: str, sql_type: str) -> str:
    """Parse a number within the range of `sql_type`, rounding half up to its scale."""
    return f"try_cast(regexp_extract({text}, r'{_NUMBER_PATTERN}', 0) AS {sql_type})"


def parse_double(text: str) -> str:
    """Parse a finite double."""
    number = parse_decimal(text, "double")
    return f"IF(abs({number}) < double('Infinity'), {number}, NULL)"


def parse_integer(text: str, sql_type: str) -> str:
    """Parse a whole number, such as `3`, `3.0` or `3e2`, within the range of `sql_type`."""
    number = parse_decimal(text, "decimal(38,18)")
    truncated = f"try_cast({number} AS {sql_type})"
    # Fast path: plain digits are by far the most common form, and need no decimal arithmetic.
    return f"""
        CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({text} AS {sql_type})
             WHEN {number} = {truncated} THEN {truncated} END
    """


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 date with optional time, fractional seconds and UTC offset. The default zone is UTC."""
    with_time = f"regexp_replace({text}, '^.{{10}}$', '$0T00:00')"
    with_seconds = f"regexp_replace({with_time}, '^.{{16}}(?!:)', '$0:00')"
    with_zone = f"regexp_replace({with_seconds}, '^.{{19}}[.0-9]*$', '$0Z')"
    return f"IF({text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}', try_cast({with_zone} AS timestamp), NULL)"


def parse_local_timestamp(text: str, utc_offset_hours: int) -> str:
    """Parse `yyyy-MM-dd HH:mm:ss`, with optional fractional seconds, as local time at a fixed UTC offset."""
    with_zone = f"concat({text}, '{utc_offset_hours:+03d}:00')"
    return f"IF({text} RLIKE r'{_LOCAL_TIMESTAMP_PATTERN}', try_cast({with_zone} AS timestamp), NULL)"


def parse_as(text: str, sql_type: str) -> str:
    """Parse `text` with the parser for `sql_type`."""
    match sql_type:
        case "string":
            return text
        case "boolean":
            return parse_boolean(text)
        case "int" | "bigint":
            return parse_integer(text, sql_type)
        case "double":
            return parse_double(text)
        case "timestamp":
            return parse_iso_timestamp(text)
        case _:
            return parse_decimal(text, sql_type)
