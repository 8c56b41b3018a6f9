"""Bounded edit distance as a column expression."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LIMIT = 30


def banded_edit_distance(a: Column, b: Column, limit: int) -> Column:
    """Return the Levenshtein distance in code points, or ``limit + 1`` if it exceeds ``limit``.

    The common prefix and suffix do not affect the distance, so they are stripped first.
    """
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(
            f"The band must fit in a machine word, which allows up to {MAX_LIMIT} edits."
        )

    def strip_common_prefix(pair: Column) -> Column:
        return _let(
            common_prefix_length(pair[0], pair[1]),
            lambda prefix_length: F.transform(
                pair, lambda text: F.substr(text, prefix_length + 1)
            ),
        )

    suffixes = _let(F.array(a, b), strip_common_prefix)
    trimmed = _let(F.transform(suffixes, F.reverse), strip_common_prefix)
    characters = F.transform(
        trimmed, lambda text: F.array_remove(F.split(text, ""), "")
    )
    return _let(
        characters, lambda pair: _banded_myers_distance(pair[0], pair[1], limit)
    )


def common_prefix_length(a: Column, b: Column) -> Column:
    """Return the common prefix length, using binary search so that characters are compared in bulk."""

    def binary_search(max_length: Column) -> Column:
        def extend_prefix(length: Column, bit: Column) -> Column:
            candidate = length + F.pow(2, bit).cast("int")
            return F.when(
                (candidate <= max_length) & F.startswith(a, F.left(b, candidate)),
                candidate,
            ).otherwise(length)

        return F.aggregate(
            F.sequence(F.log2(max_length + 1).cast("int"), F.lit(0), F.lit(-1)),
            F.lit(0),
            extend_prefix,
        )

    return _let(F.least(F.length(a), F.length(b)), binary_search)


def _banded_myers_distance(
    row_chars: Column, column_chars: Column, limit: int
) -> Column:
    """Compute edit distance with Myers' bit-vector algorithm on a sliding diagonal band (Hyyrö, 2003).

    Bit ``t`` represents the row ``t - limit`` below the current column's diagonal cell. The ``rises`` and
    ``falls`` fields mark vertical deltas of +1 and -1 relative to the cell above. The distance is
    tracked along the diagonal that ends in the last cell, on which it never decreases.
    """
    band_mask = F.lit(2 ** (2 * limit + 1) - 1).cast("long")
    above_first_row = F.lit(2**limit - 1).cast("long")
    length_diff = F.size(row_chars) - F.size(column_chars)

    def build_state(
        column: Column, vertical_pos: Column, vertical_neg: Column, distance: Column
    ) -> Column:
        fields = {
            "column": column,
            "rises": vertical_pos,
            "falls": vertical_neg,
            "distance": distance,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def step(state: Column, character: Column) -> Column:
        column = state["column"]
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]
        match_bits = (
            F.when(
                F.get(row_chars, column + (bit - limit)) == character, 2**bit
            ).otherwise(0)
            for bit in range(2 * limit + 1)
        )

        def compute_diagonal_zero(matches: Column) -> Column:
            carried = matches.bitwiseAND(vertical_pos) + vertical_pos
            return (
                carried.bitwiseXOR(vertical_pos)
                .bitwiseOR(matches)
                .bitwiseOR(vertical_neg)
                .bitwiseAND(band_mask)
            )

        def advance_state(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                band_mask.bitwiseXOR(diagonal_zero.bitwiseOR(vertical_pos))
            )
            horizontal_neg = diagonal_zero.bitwiseAND(vertical_pos)
            shifted_diagonal_zero = F.shiftright(diagonal_zero, 1)
            return build_state(
                column + 1,
                horizontal_neg.bitwiseOR(
                    band_mask.bitwiseXOR(
                        shifted_diagonal_zero.bitwiseOR(horizontal_pos)
                    )
                ),
                shifted_diagonal_zero.bitwiseAND(horizontal_pos),
                state["distance"] + 1 - F.getbit(diagonal_zero, limit + length_diff),
            )

        diagonal_zero = _let(
            reduce(operator.add, match_bits).cast("long"), compute_diagonal_zero
        )
        return F.when(state["distance"] > limit, state).otherwise(
            _let(diagonal_zero, advance_state)
        )

    initial_state = build_state(
        F.lit(0),
        band_mask.bitwiseXOR(above_first_row),
        above_first_row,
        F.abs(length_diff),
    )
    return F.aggregate(
        column_chars,
        initial_state,
        step,
        lambda state: F.least(state["distance"], F.lit(limit + 1)),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]
