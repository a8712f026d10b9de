import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from rollbook.llm.packing import best_fit, pack_best_fit
from rollbook.llm.queries import packed_sequences, token_counts
from tests.llm.support import create_df
from tests.support import to_multiset, collect_tuples

ITEMS_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"


def reference_best_fit(items, capacity, max_per_source):
    """Yield the best-fit (bin index, offset) for each item by scanning all bins."""
    bins = []
    for size, source, cluster in items:
        candidate_bins = [
            (-used, bin_index)
            for bin_index, bin_items in enumerate(bins)
            if (used := sum(item[0] for item in bin_items)) + size <= capacity
            and not (
                source
                and sum(item[1] == source for item in bin_items) >= max_per_source
            )
            and not (cluster and any(item[2] == cluster for item in bin_items))
        ]
        neg_used, bin_index = min(candidate_bins, default=(0, len(bins)))
        bins += [[]] * (bin_index == len(bins))
        bins[bin_index].append((size, source, cluster))
        yield bin_index, -neg_used


def validate_bins(pieces, lengths, capacity, max_per_source):
    """Assert that bins satisfy all constraints and pack each token exactly once; return them."""
    bins = defaultdict(list)
    spans_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.bin_offset):
        bins[piece.bin_id].append(piece)
        spans_by_doc[piece.doc_id].append((piece.first_token, piece.n_tokens))
    for bin_pieces in bins.values():
        *offsets, used = accumulate((piece.n_tokens for piece in bin_pieces), initial=0)
        assert [
            piece.bin_offset for piece in bin_pieces
        ] == offsets and used <= capacity
        assert (
            max(Counter(piece.source for piece in bin_pieces).values())
            <= max_per_source
        )
        assert len({piece.cluster for piece in bin_pieces}) == len(bin_pieces)
    assert {doc_id: sorted(spans) for doc_id, spans in spans_by_doc.items()} == {
        doc_id: [
            (start, min(capacity, length - start))
            for start in range(0, length, capacity)
        ]
        for doc_id, length in lengths
    }
    return bins


@pytest.mark.parametrize("per_source", [1, 2, 99])
def test_best_fit_selects_fullest_compatible_bin(per_source):
    rng = random.Random(per_source)
    items = [
        (
            rng.randint(1, 50),
            rng.choice([0, 1, 1, 2, 4]),
            rng.choice([0, 0, 0, 1, 2, 4]),
        )
        for _ in range(400)
    ]
    assert list(best_fit(items, 50, per_source)) == list(
        reference_best_fit(items, 50, per_source)
    )


def test_query_packs_all_tokens_with_high_fill_rate(spark, medium_dir):
    lengths = collect_tuples(token_counts(spark, medium_dir), "doc_id", "n_tokens")
    bins = validate_bins(
        packed_sequences(spark, medium_dir).collect(), lengths, 2048, 2
    )
    assert sum(length for _, length in lengths) > 0.99 * 2048 * len(bins)


def test_balances_skewed_groups_independently_of_input_partitioning(spark):
    rng = random.Random(0)
    items = [
        (n, rng.randint(1, 150), f"s{n % 3 and n % 11}", n % 3 and n)
        for n in range(1500)
    ]
    single_partition_rows, multi_partition_rows = (
        pack_best_fit(
            create_df(spark, items, ITEMS_SCHEMA, num_partitions),
            100,
            1,
            pieces_per_shard=200,
        ).collect()
        for num_partitions in (1, 5)
    )
    validate_bins(single_partition_rows, [item[:2] for item in items], 100, 1)
    assert to_multiset(single_partition_rows) == to_multiset(multi_partition_rows)
    assert (
        max(Counter(piece.bin_id >> 32 for piece in single_partition_rows).values())
        < 260
    )


def test_distributes_duplicate_rows_evenly_across_shards(spark):
    duplicates_df = create_df(spark, [(1, 5, "s", 1)] * 95, ITEMS_SCHEMA)
    pieces = pack_best_fit(duplicates_df, pieces_per_shard=10).collect()
    assert len({piece.bin_id for piece in pieces}) == len(pieces) == 95
    assert set(Counter(piece.bin_id >> 32 for piece in pieces).values()) == {9, 10}


def test_handles_nulls_and_column_collisions(spark):
    items = [
        (1, None, "s", 1),
        (2, 0, "s", 1),
        (3, 4, None, None),
        *[(None, 3, None, None)] * 2,
    ]
    docs_df = create_df(spark, items, ITEMS_SCHEMA).selectExpr(
        "*", "9 AS bin_id", "9 AS shard", "9 AS length"
    )
    packed = collect_tuples(
        pack_best_fit(docs_df, 10, 1), "doc_id", "n_tokens", "bin_id", "bin_offset"
    )
    unassigned = [(1, 0, None, None), (2, 0, None, None)]
    assert to_multiset(packed) == to_multiset(
        [*unassigned, (3, 4, 0, 0), (None, 3, 0, 4), (None, 3, 0, 7)]
    )


def test_empty_table(spark):
    assert pack_best_fit(create_df(spark, [], ITEMS_SCHEMA)).collect() == []
