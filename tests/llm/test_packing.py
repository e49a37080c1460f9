"""Tests that sequence packing preserves all tokens, respects sequence lengths and keeps padding low."""

import random
from collections import defaultdict

from shelfscore.llm.packing import (
    DEFAULT_COSTS,
    pack_best_fit,
    pack_sequences,
    pack_tokens,
)
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, make_df, collect_rows

SIZES_SCHEMA = "doc_id bigint, n_tokens bigint"


def contiguous_spans_end(spans):
    """Assert that the (start, length) spans run from 0 without gaps or overlaps, and return the end offset."""
    end = 0
    for start, length in sorted(spans):
        assert start == end
        end += length
    return end


def test_best_fit_uses_smallest_gap_and_shrinks_sequences_after_packing():
    assert pack_best_fit([7, 6, 3, 3, 2], {4: 5, 10: 10}) == (
        [0, 1, 0, 1, 2],
        [0, 0, 7, 6, 0],
        [10, 10, 4],
    )


def test_new_sequence_uses_length_with_lowest_cost_per_token():
    assert pack_best_fit([3, 3, 3], {4: 4, 10: 20})[2] == [4, 4, 4]
    assert pack_best_fit([3, 3, 3], {4: 9, 10: 10})[2] == [10]
    assert pack_best_fit([6, 3, 3], {4: 4, 10: 20})[2] == [10, 4]


def test_packs_each_token_once_with_low_padding(spark):
    rng = random.Random(0)
    sizes = [(doc_id, int(rng.lognormvariate(6, 1.3))) for doc_id in range(3000)] + [
        (3000, 1_000_000)
    ]
    sizes_df = with_clashing_columns(make_df(spark, sizes, SIZES_SCHEMA))
    placements = collect_rows(pack_sequences(sizes_df, shard_pieces=1000))
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for doc_id, first_token, n_tokens, sequence_id, position, length in placements:
        by_document[doc_id].append((first_token, n_tokens))
        by_sequence[sequence_id, length].append((position, n_tokens))

    assert {
        doc_id: contiguous_spans_end(spans) - 1 for doc_id, spans in by_document.items()
    } == dict(sizes)
    assert all(len(by_document[doc_id]) == size // 8192 + 1 for doc_id, size in sizes)
    assert len({sequence_id for sequence_id, _ in by_sequence}) == len(by_sequence)
    for (_, length), spans in by_sequence.items():
        assert length == min(
            capacity
            for capacity in DEFAULT_COSTS
            if capacity >= contiguous_spans_end(spans)
        )
    assert sum(length for _, length in by_sequence) < 1.01 * sum(
        size + 1 for _, size in sizes
    )
    assert_same_rows(
        pack_sequences(sizes_df.repartition(5), shard_pieces=1000), placements
    )


def test_handles_nulls_non_positive_sizes_duplicates_and_empty_input(spark):
    sizes_df = make_df(
        spark, [(1, None), (2, -4), (3, 0), (None, 5), (4, 3), (4, 3)], SIZES_SCHEMA
    )
    assert_same_rows(
        pack_sequences(sizes_df, {4: 5, 8: 8}, separator_tokens=0),
        [(doc_id, 0, 0, None, None, None) for doc_id in (1, 2, 3)]
        + [(None, 0, 5, 0, 0, 8), (4, 0, 3, 0, 5, 8), (4, 0, 3, 1, 0, 4)],
    )
    assert collect_rows(pack_sequences(sizes_df.limit(0))) == []


def test_packed_sequences_contain_tokens_separators_and_padding(spark):
    rows = [
        (1, list(range(1, 13))),
        (1, [21]),
        (None, None),
        (2, [31, 32, 33, 34, 35, 36]),
    ]
    encoded = with_clashing_columns(
        make_df(spark, rows, "doc_id bigint, ids array<int>")
    )
    sequences = sorted(
        collect_rows(pack_tokens(encoded, separator_id=0, costs={4: 5, 8: 8}))
    )
    assert [
        (ids, [tuple(chunk.values()) for chunk in chunks])
        for _, ids, chunks in sequences
    ] == [
        ([1, 2, 3, 4, 5, 6, 7, 8], [(0, 8, 1)]),
        ([31, 32, 33, 34, 35, 36, 0, 0], [(0, 7, 2), (7, 1, None)]),
        ([9, 10, 11, 12, 0, 21, 0, 0], [(0, 5, 1), (5, 2, 1)]),
    ]
    assert collect_rows(pack_tokens(encoded.limit(0), separator_id=0)) == []
