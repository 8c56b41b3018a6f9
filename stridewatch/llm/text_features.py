"""Language-agnostic, document-level features for text quality classification."""

import string

import numpy as np
import pyarrow as pa

from stridewatch.llm.batches import chain_hashes, to_ragged_bytes, slices, hash_words

_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "full_stop_share": b".",
    "comma_share": b",;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}
_BYTE_CLASS_MASK = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')

FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "bytes_per_word",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "lines",
    "bytes_per_line",
    "repeated_line_share",
    "finished_line_share",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. All features are zero for an empty text."""
    features = np.empty((len(texts), len(FEATURES)))
    for row_slice in slices(texts):
        data, offsets = to_ragged_bytes(texts[row_slice])
        word_hashes, word_offsets = hash_words(data, offsets)
        features[row_slice] = [
            (
                *_byte_features(text),
                *_word_features(hashes, len(text)),
                *_line_features(text.tobytes()),
            )
            for text, hashes in zip(
                np.split(data, offsets[1:-1]), np.split(word_hashes, word_offsets[1:-1])
            )
        ]
    return features


def _byte_features(text: np.ndarray) -> tuple[float, ...]:
    counts = np.bincount(text, minlength=256)
    num_bytes = max(len(text), 1)
    probabilities = counts[counts > 0] / num_bytes
    return (
        *(counts @ _BYTE_CLASS_MASK / num_bytes),
        -(probabilities * np.log2(probabilities)).sum(),
    )


def _word_features(word_hashes: np.ndarray, num_bytes: int) -> tuple[float, ...]:
    _, counts = np.unique(word_hashes, return_counts=True)
    trigrams = np.sort(
        chain_hashes(chain_hashes(word_hashes[:-2], word_hashes[1:-1]), word_hashes[2:])
    )
    num_doubled_words = np.count_nonzero(word_hashes[1:] == word_hashes[:-1])
    num_repeated_trigrams = np.count_nonzero(trigrams[1:] == trigrams[:-1])
    totals = (
        num_bytes,
        len(counts),
        counts.max(initial=0),
        num_doubled_words,
        num_repeated_trigrams,
    )
    return len(word_hashes), *(total / max(len(word_hashes), 1) for total in totals)


def _line_features(text: bytes) -> tuple[float, ...]:
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    totals = (
        len(text),
        len(lines) - len(set(lines)),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines),
    )
    return len(lines), *(total / max(len(lines), 1) for total in totals)
