"""Payload validation rules for each event type."""

from collections.abc import Mapping
from dataclasses import dataclass

from typetrail.schemas import (
    GAME_OVER,
    GAME_START,
    TYPED_CORRECT,
    TYPED_INCORRECT,
    WORD_MISSED,
    WORD_SPAWN,
)

# Conditions on a field's parsed value. An unparseable value is null and fails all of them.
NOT_NULL = "{} IS NOT NULL"
NON_NEGATIVE = "{} >= 0"
POSITIVE = "{} > 0"
RATIO = "{0} >= 0 AND {0} <= 1"
WORD = "length({0}) >= 1 AND length({0}) <= 100"
SHORT_TEXT = "length({}) <= 100"


@dataclass(frozen=True)
class Rule:
    """A SQL condition with ``{}`` as the placeholder for the field value.

    An ``optional`` field may also be missing, or explicitly null unless ``null_fails`` is set.
    """

    condition: str = NOT_NULL
    optional: bool = False
    null_fails: bool = False

    def as_sql(self, field: str) -> str:
        """Build the full SQL predicate for one payload field of a parsed event."""
        predicate = self.condition.format(f"metadata.{field}")
        if not self.optional:
            return predicate
        missing_check = "IS NULL" if self.null_fails else "IS NOT TRUE"
        return f"IF(metadata.{field} IS NULL, was_filled['{field}'] {missing_check}, {predicate})"


def optional(condition: str = NOT_NULL) -> Rule:
    """Create a rule that allows the field to be missing or null."""
    return Rule(condition, optional=True)


# Event type -> field -> rule. Fields without a rule are not validated.
PayloadRules = Mapping[str, Mapping[str, Rule]]

_PAGE_RULES = {"page_url": optional(), "user_agent": optional()}

PAYLOAD_RULES: PayloadRules = {
    GAME_START: {**_PAGE_RULES, "page_dwell_time_ms": optional()},
    WORD_SPAWN: {
        **_PAGE_RULES,
        "word": Rule(WORD),
        "spawn_x": Rule(NON_NEGATIVE),
        "initial_speed": Rule(POSITIVE),
    },
    TYPED_CORRECT: {
        **_PAGE_RULES,
        "word": Rule(WORD),
        "time_to_type_ms": Rule(NON_NEGATIVE),
        "current_speed": Rule(POSITIVE),
    },
    TYPED_INCORRECT: {
        **_PAGE_RULES,
        "attempted": Rule(SHORT_TEXT),
        "available_words": Rule(optional=True, null_fails=True),
        "closest_match": optional(),
        "chars_matched": optional(NON_NEGATIVE),
        "match_ratio": optional(RATIO),
    },
    WORD_MISSED: {**_PAGE_RULES, "word": Rule(WORD), "speed": Rule(POSITIVE)},
    GAME_OVER: {
        **_PAGE_RULES,
        "final_score": Rule(NON_NEGATIVE),
        "words_typed": Rule(NON_NEGATIVE),
        "words_missed": Rule(NON_NEGATIVE),
        "final_speed": Rule(POSITIVE),
        "active_play_time_ms": Rule(NON_NEGATIVE),
        "page_dwell_time_ms": optional(NON_NEGATIVE),
        "idle_time_ms": optional(NON_NEGATIVE),
    },
}


def get_null_sensitive_fields(rules: PayloadRules) -> list[str]:
    """Return the fields for which the parser must distinguish an explicit null from a missing value."""
    return sorted(
        {
            name
            for field_rules in rules.values()
            for name, rule in field_rules.items()
            if rule.null_fails
        }
    )
