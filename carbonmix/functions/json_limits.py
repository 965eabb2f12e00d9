"""Rewrite valid JSON that exceeds the JVM parser's limits, while keeping invalid JSON invalid.

The parser limits nesting depth and number length to under 1,000, keys to 50,000 characters and strings to 20 million.
Each step below is a Spark SQL fragment, which is much faster to build than the equivalent Column expression.
"""

# Shorter input cannot reach any of the parser's limits.
MIN_REJECTED_LENGTH = 1000

_PARSER_LIMIT = 500
_MAX_STRING_LENGTH = 20_000_000
_TRUNCATED_STRING_LENGTH = 1_000_000

# Matches a string, a number, a bracket or the text between them.
_TOKEN = r"""(?s)"(?:[^"\\]++|\\.)*+"?|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|[^"\[\]{}\d-]++|."""
_STRING_PREFIX = r"""\A"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"""


def fit_parser_limits_sql(text: str, checksum: str) -> str:
    """Return SQL for `<text>,<checksum>`, with any extracted fragments appended so they are still validated.

    Long numbers are rounded to doubles, and oversized strings are truncated to their first million characters. Long
    keys, and the values at every 500th nesting level, are extracted.
    """
    tokens = f"transform(regexp_extract_all({text}, r'{_TOKEN}', 0), token -> {_truncate_token_sql('token')})"
    fragments = f"flatten(transform(tokens, (token, i) -> {_token_fragments_sql('token', 'i', 'depths[i]', 'get(tokens, i + 1)')}))"
    with_checksum = f"""array_append({fragments}, {_fragment_sql("0L", "size(tokens)", f"',' || {checksum}")})"""
    return _let(
        "tokens",
        tokens,
        _let(
            "depths",
            _nesting_depths_sql("tokens"),
            f"concat_ws('', sort_array({with_checksum}).text)",
        ),
    )


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _truncate_token_sql(token: str) -> str:
    return rf"""CASE
        WHEN octet_length({token}) > {_PARSER_LIMIT} AND {token} RLIKE '^[0-9-]'
        THEN ' ' || replace(double({token}), 'Infinity', '1e999') || ' '
        WHEN octet_length({token}) > {_MAX_STRING_LENGTH} AND {token} RLIKE r'{_STRING_PREFIX}"\z'
        THEN regexp_extract(left({token}, {_TRUNCATED_STRING_LENGTH + 1}), r'{_STRING_PREFIX}', 0) || '"'
        ELSE {token} END"""


def _nesting_depths_sql(tokens: str) -> str:
    """Return SQL for the nesting depth after each token, computed as a prefix sum in O(log n) passes."""
    return f"""aggregate(
        sequence(0, int(log2(size({tokens})))),
        transform({tokens}, token -> int(token IN ('[', '{{')) - int(token IN (']', '}}'))),
        (sums, pass) -> transform(sums, (own, i) -> own + zeroifnull(get(sums, i - shiftleft(1, pass)))))"""


def _token_fragments_sql(token: str, position: str, depth: str, next_token: str) -> str:
    """Return SQL for a token's output fragments. Every 500 nesting levels form a layer; layers are written in order."""
    layer = f"{depth} div {_PARSER_LIMIT}"
    extracted = f"',' || {token}"
    hashed_key = f"""'"' || md5({token}) || '"' """
    return rf"""CASE
        WHEN {token} IN ('[', '{{') AND {depth} % {_PARSER_LIMIT} = 0
        THEN array({_fragment_sql(f"({depth} - 1) div {_PARSER_LIMIT}", position, "'[]'")}, {_fragment_sql(layer, position, extracted)})
        WHEN {token} IN (']', '}}') THEN array({_fragment_sql(f"({depth} + 1) div {_PARSER_LIMIT}", position, token)})
        WHEN length({token}) > {_PARSER_LIMIT} AND startswith({token}, '"') AND {next_token} RLIKE r'^\s*:'
        THEN array({_fragment_sql(layer, position, hashed_key)}, {_fragment_sql("1L", "-1", extracted)})
        ELSE array({_fragment_sql(layer, position, token)}) END"""


def _fragment_sql(layer: str, position: str, text: str) -> str:
    return f"named_struct('layer', {layer}, 'position', {position}, 'text', {text})"
