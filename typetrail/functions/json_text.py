"""Token-level JSON helpers for the rare documents that a parser would alter or reject.

Values are kept as their original tokens, preserving numeric precision and string escapes. The implementation is
iterative, so nesting depth is unlimited.
"""

import json
import re
from collections.abc import Iterator

Tokens = list[str]

_WHITESPACE = " \t\n\r"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# An invalid token consumes the rest of the text and yields an empty capture group.
_TOKEN_PATTERN = re.compile(
    rf"[{_WHITESPACE}]*+(?:({_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false|null|[\[\]{{}}:,])|.+)",
    re.DOTALL,
)
_CLOSING_BRACKETS = {"[": "]", "{": "}"}
_DEPTH_DELTAS = {"[": 1, "{": 1, "]": -1, "}": -1}


def tokenize(text: str) -> Tokens | None:
    """Split text into tokens, returning None unless it contains exactly one JSON value."""
    tokens = _TOKEN_PATTERN.findall(text)
    return tokens if all(tokens) and _is_single_json_value(tokens) else None


def items(container: Tokens) -> Iterator[Tokens]:
    """Yield the tokens of each array element, or of each object member including its key and colon."""
    depth, start = 0, 1
    for index, token in enumerate(container):
        depth += _DEPTH_DELTAS.get(token, 0)
        if (depth == 0 or (depth == 1 and token == ",")) and index > start:
            yield container[start:index]
            start = index + 1


def get_member(value: Tokens, name: str) -> Tokens:
    """Return a member's value tokens, or an empty list if it is missing or ``value`` is not an object."""
    return next(
        (
            member[2:]
            for member in reversed(_get_members(value))
            if json.loads(member[0]) == name
        ),
        [],
    )


def with_members(value: Tokens, **updates: str) -> str:
    """Set object members to the given JSON-encoded values and return compact JSON. Non-objects are treated as empty."""
    unchanged = (
        "".join(member)
        for member in _get_members(value)
        if json.loads(member[0]) not in updates
    )
    return (
        "{"
        + ",".join(
            [*unchanged, *(f'"{name}":{text}' for name, text in updates.items())]
        )
        + "}"
    )


def string_of(value: Tokens) -> str | None:
    """Decode a JSON string, replacing unpaired surrogates with '?'. Return None for other types."""
    return (
        json.loads(value[0]).encode(errors="replace").decode()
        if value and value[0][0] == '"'
        else None
    )


def simplify_json(tokens: Tokens, depth: int, token_length: int) -> str:
    """Serialize tokens, emptying containers beyond ``depth`` and rounding numbers over ``token_length`` to doubles."""
    output_tokens, current_depth = [], 0
    for token in tokens:
        depth_delta = _DEPTH_DELTAS.get(token, 0)
        if min(current_depth, current_depth + depth_delta) <= depth:
            is_long_number = len(token) > token_length and token[0] != '"'
            output_tokens.append(
                repr(float(token)).replace("inf", "1e999") if is_long_number else token
            )
        current_depth += depth_delta
    return "".join(output_tokens)


def _get_members(value: Tokens) -> list[Tokens]:
    return list(items(value)) if value[:1] == ["{"] else []


def _is_single_json_value(tokens: Tokens) -> bool:
    bracket_stack = []
    expected = "value"
    previous = ""
    for token in tokens:
        if (
            bracket_stack
            and token == bracket_stack[-1]
            and (expected == "," or previous in _CLOSING_BRACKETS)
        ):
            bracket_stack.pop()
            expected = ","
        elif expected == "value" and token in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[token])
            expected = "name" if token == "{" else "value"
        elif expected == "value" and token not in "]}:,":
            expected = ","
        elif expected == "name" and token[0] == '"':
            expected = ":"
        elif token == expected and bracket_stack:
            expected = "name" if token == "," and bracket_stack[-1] == "}" else "value"
        else:
            return False
        previous = token
    return expected == "," and not bracket_stack
