"""Split a JSON array or object into the raw text of its members.

Spark's parsers normalize values and fail on large or deeply nested ones. This scanner only
finds member boundaries, so it preserves the original text and has no size or depth limit.
"""

import re

# JSON tokens (RFC 8259), as regexes that behave the same in Python and Java.
WHITESPACE_PATTERN = r"[ \t\n\r]*+"
STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
NUMBER_PATTERN = r"-?(?:[1-9][0-9]*+|0)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

_SCALAR_PATTERN = rf'(?:"{STRING_BODY_PATTERN}"|{NUMBER_PATTERN}|true|false|null)'
_KEY_VALUE_PATTERN = rf'{WHITESPACE_PATTERN}"{STRING_BODY_PATTERN}"{WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}{_SCALAR_PATTERN}{WHITESPACE_PATTERN}'
# Matches a value without nesting, which covers nearly every payload.
_FLAT_VALUE_RE = re.compile(
    rf"\{{(?:{_KEY_VALUE_PATTERN}(?:,{_KEY_VALUE_PATTERN})*+|{WHITESPACE_PATTERN})\}}|\[{WHITESPACE_PATTERN}\]|{_SCALAR_PATTERN}".encode()
)
_WHITESPACE_RE = re.compile(WHITESPACE_PATTERN.encode())
_NONEMPTY_CONTAINER_RE = re.compile(rf"[\[{{](?!{WHITESPACE_PATTERN}[\]}}])".encode())
# Patterns for the text before and after a member's value, keyed by the container's opening bracket.
_MEMBER_PREFIX_RES = {
    b"[": re.compile(rf"(){WHITESPACE_PATTERN}".encode()),
    b"{": re.compile(
        rf'{WHITESPACE_PATTERN}("{STRING_BODY_PATTERN}"){WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}'.encode()
    ),
}
_MEMBER_SUFFIX_RES = {
    b"[": re.compile(rf"{WHITESPACE_PATTERN}(?:(,)|\])".encode()),
    b"{": re.compile(rf"{WHITESPACE_PATTERN}(?:(,)|\}})".encode()),
}
_TYPE_BY_FIRST_BYTE = {
    b"{": "object",
    b"[": "array",
    b'"': "string",
    b"t": "boolean",
    b"f": "boolean",
    b"n": "null",
}


def json_type(value: bytes) -> str:
    return _TYPE_BY_FIRST_BYTE.get(value[:1], "number")


def split_json(text: bytes | None) -> tuple[str | None, list[tuple[bytes, bytes]]]:
    """Return the JSON type and each member's quoted key and raw value. Array keys are empty.

    The type is None unless the entire input is a single valid JSON value.
    """
    text, members = text or b"", []
    position = _WHITESPACE_RE.match(text).end()
    first_byte = text[position : position + 1]
    try:
        has_next = _NONEMPTY_CONTAINER_RE.match(text, position)
        position = (
            has_next.end()
            if has_next
            else _expect(_FLAT_VALUE_RE, text, position).end()
        )
        while has_next:
            prefix = _expect(_MEMBER_PREFIX_RES[first_byte], text, position)
            suffix = _expect(
                _MEMBER_SUFFIX_RES[first_byte],
                text,
                _find_value_end(text, prefix.end()),
            )
            members.append((prefix[1], text[prefix.end() : suffix.start()]))
            position, has_next = suffix.end(), suffix[1]
    except ValueError:
        return None, []
    return (
        (json_type(first_byte), members)
        if _WHITESPACE_RE.fullmatch(text, position)
        else (None, [])
    )


def _find_value_end(text: bytes, position: int) -> int:
    bracket_stack = []
    while True:
        if flat_match := _FLAT_VALUE_RE.match(text, position):
            position = flat_match.end()
            while bracket_stack:
                suffix = _expect(_MEMBER_SUFFIX_RES[bracket_stack[-1]], text, position)
                position = suffix.end()
                if suffix[1]:
                    break
                bracket_stack.pop()
            else:
                return position
        else:
            bracket_stack.append(_expect(_NONEMPTY_CONTAINER_RE, text, position)[0])
            position += 1
        position = _expect(_MEMBER_PREFIX_RES[bracket_stack[-1]], text, position).end()


def _expect(pattern: re.Pattern, text: bytes, position: int) -> re.Match:
    if match := pattern.match(text, position):
        return match
    raise ValueError(f"Not JSON at byte {position}")
