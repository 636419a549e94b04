"""JSON helpers built on VARIANT, which distinguishes missing keys from nulls and numbers from numeric strings.

As in `parsing`, these functions take and return SQL expression strings.
"""

import uuid

_END_SENTINEL = "end of document"

# Values that VARIANT cannot represent exactly are stored as strings with this prefix. It is random so that
# input data cannot collide with it.
_RAW_PREFIX = f"raw-{uuid.uuid4().hex}:"

# VARIANT converts a number with over 38 digits, or with an exponent, to a double. Token ids have up to 78 digits.
_LONG_NUMBER_PATTERN = r"-?(?:[\d.]{39}|[\d.]{16,}+[eE]|[\d.]++[eE][+-]?\d{3})"
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?!\s*:)"
_NEXT_LONG_NUMBER_PATTERN = rf"""\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_LONG_NUMBER_PATTERN})[\d.eE+-]++)*+)({_JSON_NUMBER_PATTERN})"""

# The VARIANT types of strings and integer literals. Integers become decimals only beyond the bigint range.
_STRING_OR_INTEGER_TYPE_PATTERN = r"^(STRING|BIGINT|DECIMAL\((19|[23]\d),0\))$"

# JSON values treated as empty.
_EMPTY_VALUES = ("null", "{}", "[]", '""', "0", "0.0", "-0.0", "false")


def parse_wrapped_json(text: str) -> str:
    """Parse JSON text into a wrapped VARIANT for `extract_json_path` to read.

    Spark stops parsing after the first complete value, so it accepts `[1]<html>`. To detect trailing content,
    the text is wrapped in an array and followed by a sentinel, which must parse as the second element.
    """
    return f"""try_parse_json(concat('[', {text}, ',"{_END_SENTINEL}"]'))"""


def extract_json_path(framed: str, sql_type: str, path: str = "") -> str:
    """Extract the value at `path` (default: the root) as `sql_type`. Null if the cast fails or the JSON is invalid."""
    is_valid = f"try_variant_get({framed}, '$[1]', 'string') = '{_END_SENTINEL}'"
    return (
        f"IF({is_valid}, try_variant_get({framed}, '$[0]{path}', '{sql_type}'), NULL)"
    )


def protect_long_numbers(text: str) -> str:
    """Encode long JSON numbers as prefixed strings so VARIANT loses no precision. The converters below decode them."""
    protected = f"""regexp_replace({text}, r'{_NEXT_LONG_NUMBER_PATTERN}', '$1"{_RAW_PREFIX}$2"')"""
    return rf"IF({text} RLIKE r'[\[:,]\s*+{_LONG_NUMBER_PATTERN}' OR {text} RLIKE r'^{_LONG_NUMBER_PATTERN}', {protected}, {text})"


def wrap_raw_json(text: str) -> str:
    """Wrap valid JSON that Spark cannot parse as a prefixed VARIANT string. `to_json_string` restores the text."""
    return f"cast(concat('{_RAW_PREFIX}', {text}) AS variant)"


def to_json_string(value: str) -> str:
    """Serialize the value to JSON that is semantically equal to the original input."""
    restored = f"""regexp_replace(to_json({value}), '"{_RAW_PREFIX}([^"]*+)"', '$1')"""
    return f"""IF(startswith(to_json({value}), '"{_RAW_PREFIX}'), {to_plain_string(value)}, {restored})"""


def members(value: str, keys: list[str]) -> str:
    """Extract `keys` from a JSON object as a struct, with null for missing keys. Non-objects yield null."""
    fields = ", ".join(f"`{key}`: variant" for key in keys)
    return f"try_cast({value} AS struct<{fields}>)"


def to_plain_string(value: str) -> str:
    """Return a JSON string unquoted, null for JSON null, and any other value serialized as JSON."""
    return f"replace(cast({value} AS string), '{_RAW_PREFIX}')"


def to_id_string(value: str) -> str:
    """Convert a JSON string or integer to a string id. Any other value yields null."""
    text = f"cast({value} AS string)"
    digits = rf"regexp_substr({text}, r'(?<=^{_RAW_PREFIX})-?\d++$')"
    return f"IF(schema_of_variant({value}) RLIKE r'{_STRING_OR_INTEGER_TYPE_PATTERN}', IF({_is_raw(value)}, {digits}, {text}), NULL)"


def to_json_if_nonempty(value: str) -> str:
    """Serialize the value to JSON, or return null if it is one of `_EMPTY_VALUES`."""
    empty_literals = ", ".join(f"'{text}'" for text in _EMPTY_VALUES)
    return f"IF(to_json({value}) IN ({empty_literals}), NULL, {to_json_string(value)})"


def json_type(value: str) -> str:
    """Classify the value as `null`, `text`, `boolean`, `nested` or `number`."""
    type_names = "map('VOID', 'null', 'STRING', 'text', 'BOOLEAN', 'boolean', 'ARRAY', 'nested', 'OBJECT', 'nested')"
    type_name = f"coalesce(try_element_at({type_names}, substring_index(schema_of_variant({value}), '<', 1)), 'number')"
    return f"IF({_is_raw(value)}, 'number', {type_name})"


def parse_string_array(text: str) -> str:
    """Parse JSON text as an array of strings. Any other input yields an empty array."""
    items = extract_json_path(parse_wrapped_json(text), "array<variant>")
    all_strings = f"forall({items}, item -> schema_of_variant(item) = 'STRING')"
    return f"IF({all_strings}, cast({items} AS array<string>), array())"


def _is_raw(value: str) -> str:
    return f"startswith(cast({value} AS string), '{_RAW_PREFIX}')"
