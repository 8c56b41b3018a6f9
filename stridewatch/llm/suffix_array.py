"""Suffix arrays via SA-IS (Nong, Zhang and Chan, 2009), and permuted longest common prefix (PLCP) arrays.

A suffix is S-type if it is smaller than the next suffix and L-type if it is larger. An S-type suffix that
follows an L-type suffix is leftmost S-type (LMS). Once the LMS suffixes are sorted, two scans induce the
order of all other suffixes.
"""

import numpy as np

_PENDING = -1
_MIN_LOOKAHEAD = 1024


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes, in lexicographic order of the suffixes."""
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def build_plcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its lexicographic predecessor, in text order.

    If both suffixes follow the same byte, the value is one less than at the previous position. Only the
    remaining, irreducible positions are compared (Kärkkäinen, Manzini and Puglisi, 2009), eight bytes at a time.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    prev_bytes = np.append(np.int16(-1), data)
    prev_bytes[size] = -2
    irreducible = np.flatnonzero(prev_bytes[:size] != prev_bytes[predecessors])
    irreducible_preds = predecessors[irreducible]

    words = np.ndarray(
        size + 8, "<u8", np.append(data, np.zeros(16, np.uint8)), strides=1
    )
    max_lcp = size - np.maximum(irreducible, irreducible_preds)
    lcp = np.zeros(len(irreducible), np.int64)
    active, depth = np.arange(len(irreducible)), 0
    while len(active):
        diff_bits = (
            words[irreducible[active] + depth]
            ^ words[irreducible_preds[active] + depth]
        )
        lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        depth += 8
        active = active[(diff_bits == 0) & (depth < max_lcp[active])]

    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + np.minimum(lcp, max_lcp)
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a symbol sequence terminated by a unique zero sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms = np.flatnonzero(is_lms)
    substring_order = _induced_sort(text, is_s_type, lms[_stable_argsort(text[lms])])
    ranks = _rank_lms_substrings(text, lms, substring_order[is_lms[substring_order]])
    lms_order = (
        _sort_suffixes(ranks) if ranks.max() + 1 < len(lms) else _stable_argsort(ranks)
    )
    return _induced_sort(text, is_s_type, lms[lms_order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. A run of equal symbols takes the type of its last position."""
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    is_s_run = text[run_ends] < text[run_ends + 1]
    return np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    text: np.ndarray, lms: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of each substring between consecutive LMS positions, in text order."""
    by_position = np.zeros(len(text), np.int32)
    by_position[lms[:-1]] = np.diff(lms)
    lengths = by_position[sorted_lms]
    differs = lengths[1:] != lengths[:-1]
    active, depth = np.flatnonzero(~differs), 0
    while len(active):
        mismatch = (
            text[sorted_lms[active] + depth] != text[sorted_lms[active + 1] + depth]
        )
        differs[active[mismatch]] = True
        active = active[~mismatch & (depth < lengths[active])]
        depth += 1
    by_position[sorted_lms] = np.append(0, np.cumsum(differs))
    return by_position[lms]


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce the L-type suffixes from the sorted LMS ``seeds``, then the S-type suffixes from those."""
    bucket_sizes = np.bincount(text)
    l_counts = np.bincount(text[~is_s_type], minlength=len(bucket_sizes))
    seed_counts = np.bincount(text[seeds], minlength=len(bucket_sizes))
    ascending = _scan_buckets(
        np.where(is_s_type, -1, text), l_counts, seed_counts, seeds
    )
    # The right-to-left scan is equivalent to a left-to-right scan over the reversed alphabet.
    reversed_buckets = np.where(is_s_type, len(bucket_sizes) - 1 - text, -1)
    l_suffixes = ascending[~is_s_type[ascending]]
    descending = _scan_buckets(
        reversed_buckets,
        (bucket_sizes - l_counts)[:0:-1],
        l_counts[:0:-1],
        l_suffixes[::-1],
    )
    return np.append(len(text) - 1, descending[::-1])


def _scan_buckets(
    buckets: np.ndarray,
    induced_counts: np.ndarray,
    seed_counts: np.ndarray,
    seeds: np.ndarray,
) -> np.ndarray:
    """Scan suffixes in order, appending the suffix one position earlier to its bucket.

    Suffixes with a negative bucket id are skipped. Each bucket holds its induced suffixes followed by its
    seeds. All slots before the first pending one are final, so they are read in one vectorized step.
    """
    bucket_heads = (
        np.cumsum(induced_counts + seed_counts) - induced_counts - seed_counts
    )
    order = np.full(induced_counts.sum() + len(seeds) + 1, _PENDING)
    order[np.repeat(np.cumsum(induced_counts), seed_counts) + np.arange(len(seeds))] = (
        seeds
    )
    prev_buckets = np.append(buckets.dtype.type(-1), buckets[:-1])
    indices = np.arange(len(order))
    position, lookahead = 0, _MIN_LOOKAHEAD
    while position < len(order) - 1:
        ready = order[position : position + lookahead]
        ready = ready[: (ready == _PENDING).argmax() or None]
        position = position + len(ready)
        lookahead = max(_MIN_LOOKAHEAD, 2 * len(ready))

        targets = prev_buckets.take(ready)
        selected = (targets >= 0).nonzero()[0]
        selected = selected.take(_stable_argsort(targets.take(selected)))
        targets = targets.take(selected).astype(np.intp)
        slots = (
            bucket_heads.take(targets)
            + indices[: len(targets)]
            - targets.searchsorted(targets)
        )
        order[slots] = ready.take(selected) - 1
        bucket_heads[targets] = slots + 1
    return order[:-1]


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices. Narrow keys use radix sort; wide keys sort faster packed with their indices."""
    if keys.itemsize <= 2:
        return keys.argsort(kind="stable")
    packed = keys.astype(np.int64) << 32 | np.arange(len(keys))
    packed.sort()
    return packed & 0xFFFFFFFF
