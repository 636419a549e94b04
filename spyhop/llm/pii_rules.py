"""Rule-based PII detection for email addresses, IPv4 addresses, card numbers and phone numbers."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from spyhop.llm.spans import locate_matches

SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"


class _Rule(NamedTuple):
    """A detection rule. `hint` is a cheap regex prefilter that must match any text with a valid match of `pattern`."""

    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card_number(value: Column) -> Column:
    reversed_digits = F.split(F.reverse(_extract_digits(value)), "")
    weighted_digits = F.transform(
        reversed_digits, lambda digit, index: digit.cast("int") * (1 + index % 2)
    )
    luhn_sum = F.aggregate(
        weighted_digits,
        F.lit(0),
        lambda total, term: total + F.when(term > 9, term - 9).otherwise(term),
    )
    return F.length(_extract_digits(value)).between(12, 19) & (luhn_sum % 10 == 0)


def _is_valid_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# Possessive quantifiers and lookbehinds don't change the matches; they avoid quadratic time and deep recursion on long runs.
_RULES = {
    "email": _Rule(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": _Rule(
        r"\.[0-9]++\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_valid_ipv4,
    ),
    "card": _Rule(
        r"[0-9][\x200-9-]{11}", r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card_number
    ),
    "phone": _Rule(r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _is_valid_phone_number),
}

RULE_KINDS = tuple(_RULES)


def find_rule_spans(text: Column) -> Column:
    """Return the valid matches of all rules as (`start`, `end`, `kind`), ordered by `sort_spans`. Null text has no spans.

    Matches of one kind are leftmost and non-overlapping. Substrings of a match that fails validation are not retried.
    """
    spans = F.concat(*(_find_spans_by_kind(text, kind) for kind in RULE_KINDS))
    return F.when(text.rlike("[0-9@]"), sort_spans(spans)).otherwise(empty_spans())


def sort_spans(spans: Column) -> Column:
    """Sort `spans` by start offset, preserving the input order of ties."""
    keyed_spans = F.transform(
        spans,
        lambda span, index: F.struct(
            span["start"], index.alias("place"), span.alias("span")
        ),
    )
    return F.sort_array(keyed_spans)["span"]


def empty_spans() -> Column:
    return F.array().cast(SPANS_TYPE)


def _find_spans_by_kind(text: Column, kind: str) -> Column:
    rule = _RULES[kind]
    valid_matches = F.filter(
        locate_matches(text, rule.pattern), lambda match: rule.is_valid(match["value"])
    )
    spans = F.transform(
        valid_matches, lambda match: F.struct(match["start"], match["end"], F.lit(kind))
    ).cast(SPANS_TYPE)
    return F.when(text.rlike(rule.hint), spans).otherwise(empty_spans())
