"""SimHash fingerprints of windows, and multi-index hashing keys for Hamming radius search.

Each fingerprint bit is the majority vote of that bit across the window's feature hashes. All 64 bit
positions are counted in parallel with a bit-sliced counter, which stores one 64-bit word per binary
digit and is updated with bitwise adders. The whole computation compiles to straight-line code.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Adders duplicate their input expressions, so expression size grows quickly with the votes per step.
_VOTES_PER_STEP = 6


def with_fingerprints(df: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Add ``fingerprints``: one SimHash per window size, computed over ``features`` from index ``start``.

    ``window_sizes`` must be odd and ascending. Each size reuses the counts of the previous one.
    Out-of-bounds features are treated as zero.
    """
    input_columns = df.columns
    digit_columns = []
    majority_columns = []
    for prev_size, size in zip([0, *window_sizes], window_sizes):
        for offsets in itertools.batched(range(prev_size, size), _VOTES_PER_STEP):
            votes = [
                f"coalesce(get(features, start + {offset}), 0L)" for offset in offsets
            ]
            sums = _add_votes_sql(digit_columns, votes, (offsets[-1] + 1).bit_length())
            digit_columns = [f"digit_{bit}" for bit in range(len(sums))]
            df = df.selectExpr(
                *input_columns,
                *majority_columns,
                *map("{} AS {}".format, sums, digit_columns),
            )
        majority_columns.append(f"majority_{size}")
        df = df.selectExpr(
            "*", f"{_exceeds_sql(digit_columns, size // 2)} AS {majority_columns[-1]}"
        )
    return df.select(*input_columns, F.array(*majority_columns).alias("fingerprints"))


def block_keys(fingerprint: Column, window_size: Column, radius: int) -> Column:
    """Return one join key per block of fingerprint bits, prefixed with the block index and window size.

    There are more than ``radius / 2`` blocks, so fingerprints within the radius differ in at most one bit
    in some block (Norouzi, Punjani and Fleet, 2012). Expand one side of the join with ``multi_probe_keys``.
    """
    num_blocks, block_bits = _block_layout(radius)
    keys = []
    for block in range(num_blocks):
        low = 64 * block // num_blocks
        high = 64 * (block + 1) // num_blocks
        prefix = F.shiftleft(
            (window_size * num_blocks + block).cast("long"), block_bits
        )
        keys.append(
            F.shiftright(fingerprint, low)
            .bitwiseAND(2 ** (high - low) - 1)
            .bitwiseOR(prefix)
        )
    return F.array(*keys)


def multi_probe_keys(key: Column, radius: int) -> Column:
    """Return the block key and every variant with one bit of the block flipped."""
    return F.array(
        key, *(key.bitwiseXOR(2**bit) for bit in range(_block_layout(radius)[1]))
    )


def keys_per_fingerprint(radius: int) -> int:
    num_blocks, block_bits = _block_layout(radius)
    return num_blocks * (block_bits + 1)


def _block_layout(radius: int) -> tuple[int, int]:
    num_blocks = max(2, radius // 2 + 1)
    return num_blocks, -(-64 // num_blocks)


def _add_votes_sql(
    digits: Sequence[str], votes: Sequence[str], num_digits: int
) -> list[str]:
    """Build SQL for the counter's digits after adding one-bit votes, least significant digit first."""
    sums, carries = [], list(votes)
    for bit in range(num_digits):
        terms = [*carries, *digits[bit : bit + 1]]
        carries = []
        while len(terms) > 2:
            a, b, c, *terms = terms
            terms.append(f"({a} ^ {b} ^ {c})")
            carries.append(f"(({a} & {b}) | (({a} | {b}) & {c}))")
        if len(terms) == 2:
            carries.append(f"({' & '.join(terms)})")
        sums.append(f"({' ^ '.join(terms)})")
    return sums


def _exceeds_sql(digits: Sequence[str], threshold: int) -> str:
    """Build SQL that tests whether a count exceeds ``threshold``. More significant digits take precedence."""
    exceeds_expr = "0L"
    for bit, digit in enumerate(digits):
        exceeds_expr = (
            f"({digit} {'&' if threshold >> bit & 1 else '|'} {exceeds_expr})"
        )
    return exceeds_expr
