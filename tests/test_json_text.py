"""Tests for JSON tokenization and editing. The malformed JSON in this module is synthetic."""

import json
from random import Random

from typetrail.functions import json_text

JSON_FRAGMENTS = [
    *"[]{}:," * 2,
    '"a"',
    '"a":',
    '"\\u00e9"',
    '"\\x"',
    '"\n"',
    "1",
    "-0.5e+3",
    "01",
    "1.",
    "true",
    "nul",
    " ",
]


def test_tokenize_accepts_valid_json_and_rejects_invalid_json():
    rng, valid_count = Random(1), 0
    for _ in range(200_000):
        text = "".join(rng.choices(JSON_FRAGMENTS, k=rng.randrange(8)))
        tokens = json_text.tokenize(text)
        try:
            value = json.loads(text)
        except ValueError:
            assert tokens is None, text
        else:
            valid_count += 1
            assert json.loads("".join(tokens)) == value
    assert valid_count > 5_000


def test_member_lookup_and_replacement_use_unescaped_names():
    tokens = json_text.tokenize('{"a": [1, {"b": 2}], "\\u0062": 1e400, "c": {}}')
    assert json_text.get_member(tokens, "b") == ["1e400"]
    assert json_text.with_members(tokens, b="0") == '{"a":[1,{"b":2}],"c":{},"b":0}'
    assert json_text.with_members(json_text.get_member(tokens, "a"), b="0") == '{"b":0}'
    assert (
        json_text.simplify_json(tokens, depth=1, token_length=3)
        == '{"a":[],"\\u0062":1e999,"c":{}}'
    )
