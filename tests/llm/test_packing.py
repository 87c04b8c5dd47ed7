import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    generate_text,
)
from tillbook.llm.packing import (
    assemble_sequences,
    pack_bins,
    karmarkar_karp,
    pack_documents,
)


def get_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def assert_packed(pieces, encoded, capacity):
    actual = [
        (p.doc_id, p.doc_tokens, pos, token_id)
        for p in pieces
        for pos, token_id in enumerate(get_token_ids(p), p.start)
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded
        for entry in enumerate(ids)
    )
    assert all(0 < p.length == len(get_token_ids(p)) for p in pieces)
    for _, sequence in groupby(
        sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), lambda p: p.sequence_id
    ):
        offsets, lengths = zip(*((p.offset, p.length) for p in sequence))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )


def test_karmarkar_karp_matches_known_partitions():
    assert sorted(load for load, _ in karmarkar_karp([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(load for load, _ in karmarkar_karp([8, 7, 6, 5, 4], 3)) == [8, 11, 11]


def test_adds_bins_until_all_items_fit():
    assert len(pack_bins([6] * 10, 10)) == 10


@settings(deadline=None)
@given(st.lists(st.integers(1, 100), max_size=80))
def test_assigns_each_item_to_one_bin_within_capacity(lengths):
    bins = pack_bins(lengths, 100)
    assert sorted(index for bin_items in bins for index in bin_items) == list(
        range(len(lengths))
    )
    assert all(
        0 < sum(lengths[index] for index in bin_items) <= 100 for bin_items in bins
    )


def test_padding_is_low_for_realistic_document_lengths():
    lengths = (
        np.random.default_rng(1).lognormal(6.5, 1.1, 3000).astype(int) % 4096 + 1
    ).tolist()
    assert sum(lengths) / (4096 * len(pack_bins(lengths, 4096))) > 0.98


def test_packs_every_token_once_without_gaps(spark, tokenizer, library_ids):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 120)) for _ in range(150)),
        generate_text(rng, 20_000),
        "a " * 255,
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    packed_df = pack_documents(
        create_documents_df(spark, rows), tokenizer, capacity=256, sequences_per_pool=40
    )
    assert_packed(
        packed_df.coalesce(1).collect(),
        [(doc_id, library_ids(text)) for doc_id, text in rows],
        capacity=256,
    )


@pytest.mark.parametrize(
    "max_padding, sequences", [(0, 101), (0.02, 103), (0.25, 135), (0.5, 200)]
)
def test_splits_documents_only_as_needed_to_meet_max_padding(
    spark, tokenizer, library_ids, max_padding, sequences
):
    rng = random.Random(1)
    rows = [(doc_id, " ".join(rng.choices("abcdefgh", k=128))) for doc_id in range(200)]
    docs = create_documents_df(spark, rows, partitions=1)
    pieces = pack_documents(
        docs, tokenizer, capacity=256, max_padding=max_padding
    ).collect()
    assert_packed(
        pieces, [(doc_id, library_ids(text)) for doc_id, text in rows], capacity=256
    )
    assert len({piece.sequence_id for piece in pieces}) == sequences
    assert sum(piece.length == piece.doc_tokens == 129 for piece in pieces) == sequences


@pytest.mark.parametrize("max_padding", [-0.1, 1])
def test_rejects_out_of_range_max_padding(spark, tokenizer, max_padding):
    with pytest.raises(ValueError, match="padding"):
        pack_documents(
            create_documents_df(spark, []), tokenizer, max_padding=max_padding
        )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(1, 2, [7]), (1, 0, [5, 6]), (2, 0, [1, 2, 3, 4])]
    pieces = [
        (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in rows
    ]
    pieces_df = spark.createDataFrame(
        pieces, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = (
        assemble_sequences(pieces_df, capacity=8, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    expected = [(3, [0, 2], [5, 6, 7, 9, 9, 9, 9, 9]), (4, [0], [1, 2, 3, 4])]
    assert [
        (row.n_tokens, row.piece_offsets, get_token_ids(row)) for row in sequences
    ] == expected


def test_empty_input(spark, tokenizer):
    assert pack_documents(create_documents_df(spark, []), tokenizer).isEmpty()
