"""Strict parsing of JSON payloads.

Spark's JSON readers stop after the first value, so they accept ``{"a": 1} junk``. To detect
this, each payload is parsed as the first element of an array whose second element is a random
sentinel. It is a single valid JSON object if and only if the array has just those two elements.
"""

import secrets
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from coldaisle.functions.json_text import (
    STRING_BODY_PATTERN,
    NUMBER_PATTERN,
    WHITESPACE_PATTERN,
)

_END_SENTINEL = f"end_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
    "maxNestingDepth": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}
# Java matches an enumerated character class much faster than ranges or a negated class.
_SIMPLE_STRING_PATTERN = (
    rf'[{string.ascii_letters}{string.digits} %.:_+-]+|[^"\\\x00-\x1f]+'
)
_SIMPLE_NUMBER_PATTERN = r"-?(?:[1-9]\d*|0)(?:\.\d+)?"
_JSON_NUMBER_PATTERN = rf"^{NUMBER_PATTERN}\z"
# The parser reformats numbers and rejects very long numbers and keys. So before parsing, numbers
# are quoted, and keys far longer than any extracted key are replaced with empty strings.
_LONG_KEY_PATTERN = (
    rf'"(?=(?:[^"\\]|\\.){{1000}}+){STRING_BODY_PATTERN}"(?={WHITESPACE_PATTERN}:)'
)
_LENIENT_STRING_PATTERN = r'"((?:[^"\\]++|\\.?)*+)"?'
_TOKENS_TO_QUOTE_PATTERN = rf"{_LONG_KEY_PATTERN}|{_LENIENT_STRING_PATTERN}|(?<![0-9])({NUMBER_PATTERN})(?={WHITESPACE_PATTERN}[,\]}}])"


def with_payload_values(
    raw_df: DataFrame,
    string_keys: Sequence[str],
    numeric_keys: Sequence[str],
    key_order: Sequence[str],
) -> DataFrame:
    """Extract the given top-level keys of ``raw_payload`` into columns and add ``is_object``.

    A value is null if its key is missing or JSON null, or the payload is not a single valid
    object. Numeric values must be finite JSON numbers, quoted or unquoted; ``<key>_text`` holds
    the raw value whether or not it parses.

    Nearly all payloads are flat, have no escapes and use only the keys in ``key_order``. A regex
    fast path validates and splits those in a fraction of the time of the JSON parser, which
    handles the rest. The fast path performs best when the keys also appear in that order.
    """
    captured_keys = [key for key in key_order if key in (*string_keys, *numeric_keys)]
    # Rewrite fast-path payloads as the sentinel plus quote-delimited values. Others are unchanged.
    replacement = _END_SENTINEL + "".join(
        f'"${group}' for group in range(1, len(captured_keys) + 1)
    )
    ordered_pattern, unordered_pattern = _build_fast_path_patterns(
        key_order, string_keys, numeric_keys
    )
    text = col("_rewritten")
    is_fast_path = text.startswith(_END_SENTINEL)
    second_pass = when(is_fast_path, text).otherwise(
        regexp_replace(text, unordered_pattern, replacement)
    )
    # The parser runs outside whole-stage codegen, where rows are copied, so split values after it.
    parsed_df = (
        raw_df.withColumn(
            "_rewritten", regexp_replace("raw_payload", ordered_pattern, replacement)
        )
        .withColumn("_rewritten", second_pass)
        .withColumn("_parsed", when(~is_fast_path, _marked_object(text, captured_keys)))
        .select(
            "*",
            when(is_fast_path, split(text, '"')).alias("_plain"),
            _extract_valid_object(col("_parsed")).alias("_object"),
        )
    )

    select_exprs = ["_plain IS NOT NULL OR _object IS NOT NULL AS is_object"]
    for index, key in enumerate(captured_keys, start=1):
        regex_value = f"nullif(_plain[{index}], '')"
        parsed_value = f"_object.{key}"
        if key in string_keys:
            select_exprs.append(f"coalesce({regex_value}, {parsed_value}) AS {key}")
        else:
            valid_number = f"if({parsed_value} RLIKE r'{_JSON_NUMBER_PATTERN}', {parsed_value}, NULL)"
            select_exprs.append(
                f"double(coalesce({regex_value}, {valid_number})) AS {key}"
            )
            select_exprs.append(
                f"coalesce({regex_value}, {parsed_value}) AS {key}_text"
            )
    finite_columns = {
        key: expr(f"if(abs({key}) < double('inf'), {key}, NULL)")
        for key in numeric_keys
    }
    return parsed_df.selectExpr(*raw_df.columns, *select_exprs).withColumns(
        finite_columns
    )


def is_valid_json(text: Column | str) -> Column:
    """Check for a single valid JSON value. Nothing else parses in both an object and an array."""

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = concat(lit(prefix), text, lit(suffix))
        return _extract_valid_object(_marked_object(wrapped, ())).isNotNull()

    return parses_when_wrapped('{"value":', "}") & parses_when_wrapped(
        '{"value":[', "]}"
    )


def mask_payload_values(text: Column | str) -> Column:
    """Replace a payload's leading numeric values with ``0`` and string values with ``"0"``.

    Keys, JSON types and validity are preserved, and most payloads in a feed become identical.
    """
    key_pattern = rf'[{{,]{WHITESPACE_PATTERN}"{STRING_BODY_PATTERN}"{WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}'
    return regexp_replace(
        text,
        rf'\G({key_pattern})(?:("){STRING_BODY_PATTERN}"|{NUMBER_PATTERN}){WHITESPACE_PATTERN}(?=[,}}])',
        r"$1$2\0$2",
    )


def pushdown_barrier(*columns: Column | str) -> Column:
    """Select columns through a single-row generator to block predicate pushdown.

    Filters cannot be pushed below a generator. Without one, Catalyst inlines the JSON parser
    into every filter and join condition on a parsed field.
    """
    return inline(array(struct(*columns)))


def _build_fast_path_patterns(
    key_order: Sequence[str], string_keys: Sequence[str], numeric_keys: Sequence[str]
) -> tuple[str, str]:
    """Build two regexes that capture the requested values: keys in order, and in any order.

    Keys may be missing. For duplicate keys the last value is used, as in the JSON parser.
    """

    def build_member_pattern(key: str) -> str:
        if key in string_keys:
            return f'"{key}": ?"({_SIMPLE_STRING_PATTERN})"'
        if key in numeric_keys:
            return f'"{key}": ?({_SIMPLE_NUMBER_PATTERN})'
        return f'"{key}": ?(?:"(?:{_SIMPLE_STRING_PATTERN})"|{_SIMPLE_NUMBER_PATTERN})'

    members = [build_member_pattern(key) for key in key_order]
    ordered_pattern = f"(?>{members[0]})" + "".join(
        f"(?:, ?{member})?+" for member in members[1:]
    )
    unordered_pattern = rf'(?:(?:{"|".join(members)})(?:, ?(?=")|(?=\}})))++'
    return rf"^\{{{ordered_pattern}\}}\z", rf"^\{{{unordered_pattern}\}}\z"


def _marked_object(text: Column, keys: Sequence[str]) -> Column:
    fields = ", ".join(f"{key}: string" for key in (*keys, _END_SENTINEL))
    quoted = regexp_replace(text, _TOKENS_TO_QUOTE_PATTERN, '"$1$2"')
    wrapped = concat(
        lit(f'{{"{_END_SENTINEL}":['), quoted, lit(f',{{"{_END_SENTINEL}":""}}]}}')
    )
    return from_json(
        wrapped,
        f"{_END_SENTINEL} array<struct<{fields}>>, damaged string",
        _STRICT_JSON_OPTIONS,
    )


def _extract_valid_object(parsed: Column) -> Column:
    items = parsed[_END_SENTINEL]
    is_valid = (
        parsed["damaged"].isNull()
        & (size(items) == 2)
        & get(items, 1)[_END_SENTINEL].isNotNull()
    )
    return when(is_valid, get(items, 0))
