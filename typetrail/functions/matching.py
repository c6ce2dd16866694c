"""Column expressions that reproduce how the game matches submitted text against the words on screen.

``typed_text`` is always the lowercased submitted text, and ``words`` is an array without nulls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from typetrail.functions.text import lower_case


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two strings, in code points."""
    char_matches = F.zip_with(
        F.split(left, ""), F.split(right, ""), lambda a, b: a.eqNullSafe(b)
    )
    return (
        F.when(F.substring(left, 1, 1) != F.substring(right, 1, 1), 0)
        .when(left == right, F.length(left))
        .otherwise(F.array_position(char_matches, False).cast("int") - 1)
    )


def round_to_two_decimals(ratio: Column) -> Column:
    """Round a ratio in [0, 1] as browsers do: half up, based on the double's exact value.

    Spark's ``round`` uses the shortest decimal representation, so it rounds 3/40 to 0.08 even though the
    double is just below 0.075. Scaling by a power of two is lossless, so the rest is integer arithmetic.
    """
    scaled = (ratio * 2.0**62).cast("bigint").cast("decimal(19, 0)")
    return F.call_function("div", scaled * 100 + 2**61, F.lit(2**62)) / 100


def find_matching_word(typed_text: Column, words: Column) -> Column:
    """Return the first word that equals the typed text, ignoring case."""
    return F.get(F.filter(words, lambda word: lower_case(word) == typed_text), 0)


def prefix_matches(typed_text: Column, words: Column) -> Column:
    """Map each word to ``struct(chars, place, word)``, with its common prefix length and array index."""
    return F.transform(
        words,
        lambda word, index: F.struct(
            common_prefix_length(typed_text, lower_case(word)).alias("chars"),
            index.alias("place"),
            word.alias("word"),
        ),
    )


def find_closest_word(matches: Column) -> Column:
    """Return the best match from a non-empty ``prefix_matches`` array as ``struct(word, chars, ratio)``.

    Among the words with the longest common prefix, the one with the highest match ratio is selected. The game
    compares each exact ratio with the rounded ratio of the current best match, so tie-breaking depends on order:
    at 1/3 the later word wins and at 2/3 the earlier one does. This requires a fold rather than a maximum.
    """
    max_prefix_length = F.coalesce(F.array_max(matches["chars"]), F.lit(0))
    initial_match = F.struct(
        F.get(matches, 0)["word"].alias("word"),
        max_prefix_length.alias("chars"),
        F.lit(0.0).alias("ratio"),
    )

    def update_best_match(best: Column, match: Column) -> Column:
        ratio = match["chars"] / F.length(lower_case(match["word"]))
        candidate = F.struct(
            match["word"].alias("word"),
            best["chars"].alias("chars"),
            round_to_two_decimals(ratio).alias("ratio"),
        )
        return F.when(
            (match["chars"] == best["chars"]) & (ratio > best["ratio"]), candidate
        ).otherwise(best)

    return F.aggregate(matches, initial_match, update_best_match)
