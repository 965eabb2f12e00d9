"""Regex builders for JSON with a known layout, so values can be extracted directly from the text.

Spark builds a cast for every value extracted from a variant, which costs far more than parsing. These patterns
match only valid JSON that yields the same values either way; all other input falls back to `json_values`.
"""

_SPACE = r"[ \t\n\r]*+"
_COMMA = f"{_SPACE},{_SPACE}"

# No escape sequences, so a string needs no unescaping and cannot contain anything that looks like an object member.
PLAIN_STRING = r'"[^"\\\x00-\x1F]*+"'
# Unsigned and at most 15 digits, so casting from string and from decimal gives the same double.
PLAIN_NUMBER = r"(?:0|[1-9][0-9]{0,5}+)(?:\.[0-9]{1,9}+)?+"


def object_pattern(
    members: dict[str, str], optional: dict[str, str] | None = None
) -> str:
    """Build a regex for an object with exactly `members` (key to pattern), in order, preceded by any of `optional`."""
    optional_prefix = "".join(
        f"(?:{member_pattern(*pair)}{_COMMA})?+" for pair in (optional or {}).items()
    )
    return rf"\{{{_SPACE}{optional_prefix}{_COMMA.join(member_pattern(*pair) for pair in members.items())}{_SPACE}\}}"


def array_pattern(element: str) -> str:
    """Build a regex for a non-empty array of `element`. The possessive quantifier keeps stack usage constant."""
    return wrap_in_brackets(f"{element}(?:{_COMMA}{element})*+")


def wrap_in_brackets(content: str) -> str:
    return rf"\[{_SPACE}{content}{_SPACE}\]"


def member_after_pattern(preceding_text: str, key: str, value_pattern: str) -> str:
    """Build a regex for the member after the string `preceding_text`. The literal prefix speeds up the search."""
    return f'"{preceding_text}"{_COMMA}{member_pattern(key, value_pattern)}'


def document_pattern(value_pattern: str) -> str:
    return rf"\A{_SPACE}{value_pattern}{_SPACE}\z"


def member_pattern(key: str, value_pattern: str) -> str:
    """Build a regex for an object member named `key` whose value matches `value_pattern`."""
    return f'"{key}"{_SPACE}:{_SPACE}{value_pattern}'
