"""Tokenize documents with a word-level cache to avoid re-encoding repeated words."""

import itertools
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stridewatch.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    to_ragged_bytes,
    limit_arrow_batch_size,
    lengths_to_offsets,
    releasing_memory,
    slices,
)
from stridewatch.llm.corpus import text_or_empty

MAX_CACHE_BYTES = 32 * 2**20

_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_WORDS_PER_BATCH = 2048
# Lead bytes of the multi-byte UTF-8 sequences that can encode Unicode whitespace.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_BYTES = np.arange(256)
_IS_VISIBLE_LEAD_BYTE = (_BYTES > 32) & ~np.isin(_BYTES, _WHITESPACE_LEAD_BYTES)


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize(docs: DataFrame, tokenizer_file: str, separator_id: int) -> DataFrame:
    """Tokenize each document and append the separator token.

    Returns ``doc_id``, ``source``, ``doc_tokens`` and ``ids``. Token ids are packed as little-endian uint16
    if all of them fit, otherwise uint32. The tokenizer file is broadcast with an empty, size-bounded
    cache that each worker populates and reuses across tasks.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (Path(tokenizer_file).read_bytes(), [])
    )

    @releasing_memory
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer_bytes, cache = broadcast_state.value
        tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        id_dtype = np.dtype(
            "<u2"
            if max(tokenizer.get_vocab_size() - 1, separator_id) < 2**16
            else "<u4"
        )
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slices(batch["text"], 4 * SLICE_BYTES)
        ):
            ids, offsets = _encode_texts(chunk["text"], tokenizer, cache, id_dtype)
            lengths = np.diff(offsets) + 1
            ids_with_separator = to_binary_array(
                np.insert(ids, offsets[1:], separator_id), lengths_to_offsets(lengths)
            )
            columns = {
                "doc_id": chunk["doc_id"],
                "source": chunk["source"],
                "doc_tokens": lengths,
            }
            yield pa.record_batch(columns | {"ids": ids_with_separator})

    texts_df = docs.select(
        docs["doc_id"].cast("long"),
        docs["source"].cast("string"),
        text_or_empty().alias("text"),
    )
    return limit_arrow_batch_size(texts_df).mapInArrow(
        tokenize_partition, "doc_id long, source string, doc_tokens long, ids binary"
    )


def _encode_texts(
    texts: pa.Array,
    tokenizer: Tokenizer,
    cache: list[pa.RecordBatch],
    id_dtype: np.dtype,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of token ids per text. ``cache`` maps each previously seen ``word`` to its ``ids``."""
    data, offsets = to_ragged_bytes(texts)
    boundaries = _find_word_boundaries(texts, tokenizer)
    words = to_binary_array(data, boundaries).dictionary_encode()
    cached = pa.Table.from_batches(cache, _CACHE_SCHEMA)
    if cached.nbytes > MAX_CACHE_BYTES:
        cache.clear()
    cached = cached.filter(pc.is_in(cached["word"], words.dictionary))
    uncached = words.dictionary.filter(
        pc.invert(pc.is_in(words.dictionary, cached["word"]))
    )
    cache.append(
        pa.record_batch(
            [
                uncached,
                pa.array(_encode_words(tokenizer, uncached, id_dtype), pa.binary()),
            ],
            _CACHE_SCHEMA,
        )
    )

    lookup = pa.concat_batches([*cached.to_batches(), cache[-1]])
    lookup_indices = pc.index_in(words.dictionary, lookup["word"]).take(words.indices)
    ids, word_offsets = to_ragged_bytes(lookup["ids"].take(lookup_indices))
    return (
        ids.view(id_dtype),
        word_offsets[np.searchsorted(boundaries, offsets)] // id_dtype.itemsize,
    )


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array, id_dtype: np.dtype
) -> Iterator[bytes]:
    for batch in itertools.batched(words.to_numpy(False), _WORDS_PER_BATCH):
        decoded_words = [word.decode(errors="replace") for word in batch]
        for encoding in tokenizer.encode_batch_fast(
            decoded_words, add_special_tokens=False
        ):
            yield np.array(encoding.ids, id_dtype).tobytes()


def _find_word_boundaries(texts: pa.Array, tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte offsets at which the texts can be split without changing their tokenization.

    The byte-level pre-tokenizer always splits before a space that precedes a visible character, and at the
    end of a run of letters. Texts are not split for other pre-tokenizers or if they contain a special token.
    """
    data, offsets = to_ragged_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_supported = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if is_supported and tokenizer.normalizer is None and len(data):
        is_letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
        is_boundary[:-2] = (data[:-1] == ord(" ")) & _IS_VISIBLE_LEAD_BYTE[data[1:]]
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
        for token in tokenizer.get_added_tokens_decoder().values():
            for row in np.flatnonzero(pc.match_substring(texts, token.content)):
                is_boundary[offsets[row] : offsets[row + 1]] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
