"""Test bin packing plans against exhaustive search, and packed sequences against reference token IDs."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from docklake.llm.bin_patterns import (
    BinPattern,
    best_fit_decreasing,
    fix_dominant_bins,
    plan_bins,
)
from docklake.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from docklake.llm.queries import BYTE_TOKENIZER, pack_document_chunks
from docklake.llm.tokenizer import tokenizer_path
from tests.llm.corpus import create_documents_df, edge_case_rows, read_table_rows
from tests.llm.test_tokens import reference_token_ids
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    configured,
    create_df,
    max_partition_fraction,
)


def expand_bin_patterns(patterns: list[BinPattern]) -> list[list[int]]:
    return [
        [length for length, count in runs for _ in range(count)]
        for runs, num_bins in patterns
        for _ in range(num_bins)
    ]


@cache
def fewest_bins(lengths: tuple[int, ...], capacity: int) -> int:
    if not lengths:
        return 0
    masks = product((False, True), repeat=len(lengths) - 1)
    remainders = {
        tuple(length for length, is_remaining in zip(lengths[1:], mask) if is_remaining)
        for mask in masks
    }
    return 1 + min(
        fewest_bins(remaining, capacity)
        for remaining in remainders
        if sum(lengths) - sum(remaining) <= capacity
    )


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, bin_size_counts = Random(0), Counter()
    for _ in range(600):
        min_length = rng.randint(1, 8)
        lengths = sorted(rng.randint(min_length, 18) for _ in range(rng.randint(1, 9)))
        fixed_patterns, remaining = fix_dominant_bins(Counter(lengths), 24)
        bins, remaining = expand_bin_patterns(fixed_patterns), sorted(
            Counter(remaining).elements()
        )
        assert sorted(sum(bins, remaining)) == lengths and all(
            sum(bin_items) <= 24 for bin_items in bins
        )
        assert len(bins) + fewest_bins(tuple(remaining), 24) == fewest_bins(
            tuple(lengths), 24
        )
        bin_size_counts.update(map(len, bins))
    assert min(bin_size_counts[1], bin_size_counts[2], bin_size_counts[3]) > 10


def test_dominance_reduction_can_use_fewer_bins_than_best_fit_alone():
    counts = Counter([3, 4, 6, 8, 12, 14])
    assert len(expand_bin_patterns(plan_bins(counts, 24))) < len(
        expand_bin_patterns(best_fit_decreasing(counts, 24))
    )


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = Random(1)
    for _ in range(100):
        lengths, loads = (
            sorted(rng.choices(rng.sample(range(1, 41), 8), k=150), reverse=True),
            [],
        )
        for length in lengths:
            best_load = max((load for load in loads if load + length <= 40), default=0)
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + length)
        bins = expand_bin_patterns(best_fit_decreasing(Counter(lengths), 40))
        assert (
            sorted(map(sum, bins)) == sorted(loads)
            and sorted(sum(bins, []), reverse=True) == lengths
        )


def test_plan_for_a_trillion_chunks_is_compact_and_near_optimal():
    rng = Random(2)
    counts = {
        length: rng.randrange(10**9, 2 * 10**9) * 600 // (length + 600)
        for length in range(1, 1025)
    }
    patterns = plan_bins(counts, 1024)
    assert len(patterns) < 4096
    assert (
        sum(pattern.bins for pattern in patterns)
        <= 1.001 * sum(length * count for length, count in counts.items()) / 1024
    )


def reference_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    chunks = []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(tokenizer_path(BYTE_TOKENIZER), rows)
    ):
        ids, ends = np.array([*ids, 2], "<u4"), range(len(ids) + 1, 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            chunks.append(
                (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    return chunks


def get_contiguous_fill_lengths(packed_df, capacity: int) -> list[int]:
    fill_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        packed_df.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == fill_lengths[sequence_id] <= capacity - length
        fill_lengths[sequence_id] += length
    return list(fill_lengths.values())


def test_edge_case_documents_round_trip_through_sequences(spark):
    rows = [*edge_case_rows(), *((100 + n, " a" * n) for n in (62, 63, 64, 127))]
    chunks_df = chunk_documents(
        create_documents_df(spark, rows, ["length", "ids"]),
        tokenizer_path(BYTE_TOKENIZER),
        2,
        64,
    )
    packed_df = pack_chunks(
        chunks_df.withColumns(
            {name: lit("extra") for name in ("offset", "rank", "row")}
        ),
        64,
    )
    assert_same_rows(packed_df.select(chunks_df.columns), reference_chunks(rows, 64))
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == len(get_contiguous_fill_lengths(packed_df, 64))
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :][: 4 * chunk.length] == chunk.ids
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_sample_data_packs_with_at_least_99_percent_efficiency(spark, sample):
    packed_df = pack_document_chunks(spark, sample)
    expected = reference_chunks(
        read_table_rows(sample, "documents", "doc_id", "text"), 1024
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected],
    )
    assert np.mean(get_contiguous_fill_lengths(packed_df, 1024)) >= 0.99 * 1024


def test_skewed_lengths_and_duplicates_are_spread_across_partitions(spark):
    chunks_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "if(id % 3 < 2, 7, id % 50 + 1) length"
    )
    with configured(spark, CLUSTER_LIKE_CONF):
        packed_df = pack_chunks(chunks_df, 50)
        assert max_partition_fraction(packed_df) < 0.2
        assert (
            sum(get_contiguous_fill_lengths(packed_df, 50))
            == chunks_df.agg(F.sum("length")).first()[0]
        )
        assert_same_rows(packed_df, pack_chunks(chunks_df.repartition(3), 50))


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="no length between 1 and 10"):
        pack_chunks(create_df(spark, [(length,)], "length int"), 10)


def test_empty_input_returns_no_rows(spark):
    assert pack_chunks(
        chunk_documents(
            create_documents_df(spark, []), tokenizer_path(BYTE_TOKENIZER), 2
        )
    ).isEmpty()
