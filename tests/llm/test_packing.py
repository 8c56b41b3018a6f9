import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stridewatch.llm import packing, queries
from stridewatch.llm.packing import assemble_sequences, pack_documents
from stridewatch.llm.round_robin import UNIT, RoundRobin
from stridewatch.llm.tokens import default_tokenizer_path, tokenize
from tests.compare import assert_same_rows
from tests.llm.made_up import corpus, make_edge_case_rows, generate_text, stored


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def assert_gapless(pieces, sequence_length):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


def sequential_round_robin(lengths, weights, window):
    """Yield (queue, token index) pairs in the order produced by sequential deficit round robin."""
    emitted = [0] * len(lengths)
    deficits = [0] * len(lengths)
    while active_queues := [
        queue for queue, length in enumerate(lengths) if emitted[queue] < length
    ]:
        for queue in active_queues:
            deficits[queue] += int(
                np.ceil(
                    weights[queue]
                    / sum(weights[q] for q in active_queues)
                    * window
                    * UNIT
                )
            )
            while deficits[queue] >= UNIT and emitted[queue] < lengths[queue]:
                yield queue, emitted[queue]
                emitted[queue], deficits[queue] = (
                    emitted[queue] + 1,
                    deficits[queue] - UNIT,
                )


@pytest.mark.parametrize("seed", range(20))
def test_arbitrary_token_ranges_match_sequential_schedule(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(2, 300) for _ in range(5)]
    weights = rng.choices([1, 3, 20, 170], k=5)
    split_points = [rng.randrange(1, length) for length in lengths]
    token_ranges = [
        (q, *bounds)
        for q in range(5)
        for bounds in ((0, split_points[q]), (split_points[q], lengths[q]))
    ]
    stream = {}
    for range_index, start, length, position in zip(
        *RoundRobin.plan(lengths, weights, 16).turns(*np.array(token_ranges).T)
    ):
        assert position not in stream
        stream |= {
            position + n: (token_ranges[range_index][0], start + n)
            for n in range(length)
        }
    assert stream == dict(enumerate(sequential_round_robin(lengths, weights, 16)))


def test_splitting_at_word_boundaries_preserves_tokens(spark, ids_of):
    rng = random.Random(0)
    fragments = [
        *" \n\t'.,1aZé  \x1c\x85語😀",
        "  ",
        "\n\n",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=25))) for n in range(1500)]
    actual = [
        (row.doc_id, row.ids)
        for row in tokenize(corpus(spark, rows), default_tokenizer_path(), 0).collect()
    ]
    assert sorted(actual) == [
        (doc_id, np.array(ids_of(text), "<u2").tobytes()) for doc_id, text in rows
    ]


def test_report_covers_each_token_once_and_mixes_sources_proportionally(
    spark, small_dir, ids_of
):
    pieces = (
        queries.packed_pieces(spark, small_dir).orderBy("doc_id", "start").collect()
    )
    assert_gapless(pieces, 1024)
    tokens_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in stored(small_dir, "documents", "doc_id", "text")
    }
    doc_counts = Counter()
    source_counts = Counter()
    sequence_counts = defaultdict(Counter)
    for piece in pieces:
        piece_tokens = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.doc_tokens) == (
            doc_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(piece_tokens)
        doc_counts[piece.doc_id] += piece.length
        source_counts[piece.source] += piece.length
        sequence_counts[piece.sequence_id][piece.source] += piece.length
    assert doc_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for mix in (
        sequence_counts[sequence_id] for sequence_id in range(len(sequence_counts) - 2)
    ):
        assert (
            max(
                abs(mix[s] - 1024 * total / source_counts.total())
                for s, total in source_counts.items()
            )
            < 10
        )


def test_edge_case_rows_round_trip_regardless_of_partitioning(
    spark, ids_of, monkeypatch
):
    monkeypatch.setattr(packing, "MAX_NATURAL_QUEUES", 1)
    docs = corpus(spark, make_edge_case_rows())
    pieces = pack_documents(docs, 256)
    assert_gapless(pieces.collect(), 256)
    assert_same_rows(pieces, pack_documents(docs.coalesce(1), 256))
    sequences = [
        np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pieces, 256, padding_id=70_000).collect()
    ]
    packed = np.stack(sequences).ravel()
    assert Counter(packed[packed != 70_000].tolist()) == Counter(
        i for _, t in make_edge_case_rows() for i in ids_of(t)
    )


def test_mixture_weights_hold_until_a_source_is_exhausted(spark):
    docs = corpus(spark, [(n, generate_text(n, 100)) for n in range(9)])
    first_pieces = pack_documents(
        docs, 50, {"source0": 6, "source1": 3, None: 1}, sequences_per_window=2
    ).where("sequence_id < 20")
    token_counts = (
        first_pieces.groupBy((first_pieces.sequence_id / 2).cast("int"), "source")
        .sum("length")
        .collect()
    )
    assert Counter(row[1:] for row in token_counts) == {
        ("source0", 60): 10,
        ("source1", 30): 10,
        (None, 10): 10,
    }
    with pytest.raises(ValueError, match="positive weight"):
        pack_documents(docs, mixture={"source0": 1})


def test_empty_corpus(spark):
    assert pack_documents(corpus(spark, [])).isEmpty()
