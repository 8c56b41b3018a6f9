"""Split texts into fragments so that identical byte windows always fall in fragments with the same anchor.

A window's anchor is the minimum hash of its fixed-length substrings (winnowing: Schleimer,
Wilkerson and Aiken, 2003). It depends only on the window's contents. A fragment is a run of consecutive
windows with the same anchor.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from stridewatch.llm.batches import chain_hashes, to_ragged_bytes, concat_ranges

MAX_FRAGMENT_WINDOWS = 1024
WORD_BYTES = 8

_WINDOWS_PER_CHUNK = 2**15


def split_into_fragments(
    texts: pa.Array, window: int, anchor_bytes: int
) -> dict[str, np.ndarray]:
    """Return each fragment's ``row``, ``start``, number of ``windows``, ``anchor`` and 128-bit ``digest``.

    ``recurs`` flags fragments whose anchor occurs at multiple positions, which is a necessary condition
    for a fragment to contain duplicate windows.
    """
    data, offsets = to_ragged_bytes(texts)
    run_starts, run_anchors, repeats = map(
        np.concatenate, zip(*_iter_anchor_runs(data, window, anchor_bytes))
    )
    starts = np.union1d(run_starts, offsets)
    starts = starts[starts < len(data)]
    rows = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(np.append(starts[1:], len(data)), offsets[rows + 1] - window + 1)

    n_parts = -(np.minimum(starts - stops, 0) // MAX_FRAGMENT_WINDOWS)
    rows = np.repeat(rows, n_parts)
    stops = np.repeat(stops, n_parts)
    starts = np.repeat(starts, n_parts) + MAX_FRAGMENT_WINDOWS * concat_ranges(
        np.zeros_like(n_parts), n_parts
    )
    stops = np.minimum(stops, starts + MAX_FRAGMENT_WINDOWS)
    view, ends = data.data, stops + window - 1
    digests = b"".join(
        xxhash.xxh3_128_digest(view[a:b])
        for a, b in zip(starts.tolist(), ends.tolist())
    )
    return {
        "row": rows,
        "start": starts - offsets[rows],
        "windows": stops - starts,
        "anchor": run_anchors[np.searchsorted(run_starts, starts, "right") - 1].view(
            np.int64
        ),
        "digest": np.frombuffer(digests, np.int64).reshape(-1, 2),
        "recurs": np.searchsorted(repeats, stops - 1)
        > np.searchsorted(repeats, starts),
    }


def _iter_anchor_runs(
    data: np.ndarray, window: int, anchor_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each chunk's run start offsets, run anchors and anchor repeat offsets.

    A repeat is where the anchor slides out of the window and is replaced by an equal hash.
    """
    padded = np.append(data, np.zeros(window, np.uint8))
    words = np.ndarray(len(padded) - WORD_BYTES + 1, "<u8", padded, strides=1)
    for chunk_start in range(0, max(len(data), 1), _WINDOWS_PER_CHUNK):
        # Include one extra window to compare the chunk's last window with the next chunk's first.
        chunk = words[
            chunk_start : chunk_start + _WINDOWS_PER_CHUNK + 1 + window - WORD_BYTES
        ].copy()
        hashes = _rolling_reduce(chunk, WORD_BYTES, anchor_bytes, chain_hashes)
        anchors = _rolling_reduce(hashes, 1, window - anchor_bytes + 1, np.minimum)
        anchor_changed = anchors[1:] != anchors[:-1]
        starts = np.flatnonzero(np.append(chunk_start == 0, anchor_changed))
        repeats = np.flatnonzero(
            ~anchor_changed & (hashes[: len(anchor_changed)] == anchors[:-1])
        )
        yield chunk_start + starts, anchors[starts], chunk_start + repeats


def _rolling_reduce(
    values: np.ndarray, width: int, target: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Widen rolling aggregates from window size ``width`` to ``target`` by repeated doubling."""
    while step := min(width, target - width):
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
