"""Test sequence packing against sequential best-fit decreasing, and check that document tokens round-trip."""

import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from railtide.llm.best_fit import pack_best_fit
from railtide.llm.packing import (
    PACKING_TOKENIZER,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from railtide.llm.tokenizer import resolve_tokenizer_path
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    sort_rows,
    prose,
)

CAPACITY = 64


def sequential_best_fit(sizes):
    remaining_capacities = []
    for size in sorted(sizes, reverse=True):
        bin_index = bisect_left(remaining_capacities, size)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(bin_index)
                if bin_index < len(remaining_capacities)
                else CAPACITY
            )
            - size,
        )
    return len(remaining_capacities)


def count_sequences(placements, capacity=CAPACITY):
    """Count sequences in (sequence_id, offset, length) rows, asserting contiguous IDs and offsets and no overflow."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def place(spark, sizes):
    pieces_df = make_df(
        spark,
        [(piece_id, size, 0) for piece_id, size in enumerate(sizes)],
        "id long, size long, tie long",
    )
    return collect_sorted(pack_best_fit(pieces_df, CAPACITY))


@pytest.mark.parametrize(
    "sizes",
    [
        np.minimum(
            np.random.default_rng(0).lognormal(3, 0.7, 3000).astype(int) + 1, CAPACITY
        ).tolist(),
        [1] * 1000,
        [33] * 200 + [30] + [13] * 400,
    ],
    ids=["mixed", "tiny", "two to a gap"],
)
def test_packs_as_tightly_as_sequential_best_fit(spark, sizes):
    placements = place(spark, sizes)
    assert [row[0] for row in placements] == list(range(len(sizes)))
    sequence_count = count_sequences(
        (sequence_id, offset, sizes[piece_id])
        for piece_id, sequence_id, offset in placements
    )
    assert sequence_count <= 1.005 * sequential_best_fit(sizes)


def test_range_partitioning_preserves_results(spark, settings):
    sizes = random.Random(2).choices([9, 20, 20, 25, 37, 44, 64], k=900)
    single_range_placements = place(spark, sizes)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert place(spark, sizes) == single_range_placements


def test_sequences_preserve_all_document_tokens(spark):
    rng = random.Random(4)
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    texts = [" a" * n for n in (62, 63, 64, 127)] + [
        prose(rng, rng.randrange(60)) for _ in range(30)
    ]
    rows = [*enumerate(texts), (50, "in<|endoftext|>side"), *make_edge_case_documents()]
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [2],
            "<u4",
        )
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -CAPACITY))):
            piece_tokens = token_ids[max(end - CAPACITY, 0) : end]
            expected.append(
                (
                    doc_id,
                    piece,
                    end - len(piece_tokens),
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                    piece_tokens.tobytes(),
                )
            )

    packed_df = pack_pieces(
        split_into_pieces(make_documents_df(spark, rows), tokenizer_path, CAPACITY),
        CAPACITY,
    )
    pieces = packed_df.collect()
    assert sort_rows(piece[:6] for piece in pieces) == sort_rows(expected)
    sequences_by_id = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert count_sequences(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    ) == len(sequences_by_id)
    for piece in pieces:
        sequence = sequences_by_id[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack_pieces(
            split_into_pieces(
                make_documents_df(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
            )
        ).count()
        == 0
    )
    with pytest.raises(Exception, match="1 to 1024 tokens"):
        pack_pieces(
            make_df(spark, [(1, 0, 1025)], "doc_id long, piece int, length long")
        )
