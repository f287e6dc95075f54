from collections import Counter
from dataclasses import replace
from itertools import cycle, groupby, islice

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    sort_rows,
    with_conflicting_columns,
    write_documents,
)
from tickloom.llm import jobs, mixing

RECIPE = replace(jobs.RECIPE, block_words=16)
SOURCES = ["web"] * 12 + ["Zines", "books", "books", "news", "news", "news", "é", None]
ROWS = [
    (i, generate_text(i, 20 + i % 150), SOURCES[i % len(SOURCES)]) for i in range(400)
] + EDGE_CASE_ROWS


def size(text):
    return len((text or "").encode().split())


@pytest.fixture(scope="module")
def allocated(spark):
    return mixing.allocate_documents(create_docs_df(spark, ROWS), RECIPE).collect()


@given(
    st.lists(st.integers(0, 50), min_size=1, max_size=8).filter(any),
    st.integers(0, 200),
)
def test_sainte_lague_matches_sequential_apportionment(votes, seats):
    expected = [0] * len(votes)
    for _ in range(seats):
        expected[
            max(
                range(len(votes)),
                key=lambda party: votes[party] / (2 * expected[party] + 1),
            )
        ] += 1
    assert mixing.sainte_lague(np.array(votes, float), seats).tolist() == expected


def test_capped_targets_redistribute_excess_within_caps():
    weights = np.array([3.0, 1, 2, 0])
    assert mixing.capped_targets(
        weights, np.array([10, 900, 250, 900]), 600
    ).tolist() == [10, 340, 250, 0]
    assert mixing.capped_targets(weights, np.array([1, 2, 3, 4]), 600).tolist() == [
        1,
        2,
        3,
        0,
    ]


def test_sources_reach_their_targets(allocated):
    source_sizes, sampled_words = Counter(), Counter()
    for row in allocated:
        assert row.size == size(row.text) and 0 <= row.taken <= 2 * row.size
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = {row.source: row.target for row in allocated}
    assert len(allocated) == len(ROWS) and all(
        row.source_size == source_sizes[row.source] for row in allocated
    )
    assert sum(targets.values()) == pytest.approx(1.5 * source_sizes.total())
    assert all(
        abs(sampled_words[source] - target) <= 2 * RECIPE.block_words
        for source, target in targets.items()
    )
    weights = dict(
        zip(
            ["", "Zines", "books", "news", "web", "Ünï", "é", None],
            [3, 1, 2] * 3,
            strict=False,
        )
    )
    scale = targets["books"] / weights["books"]
    assert targets == pytest.approx(
        {name: min(scale * weights[name], 2 * source_sizes[name]) for name in weights}
    )


def test_shards_are_block_aligned_and_source_is_exhausted_before_repeating(allocated):
    quotas = Counter()
    for row in allocated:
        sample_counts = Counter(
            piece.first_word + i for piece in row.pieces for i in range(piece.n_words)
        )
        assert sum(sample_counts[i] for i in range(row.size)) == row.taken
        if row.source_size > 1000:
            assert all(
                abs(sample_counts[i] - row.target / row.source_size) <= 1
                for i in range(row.size)
            )
        for piece in row.pieces:
            quotas[row.source, piece.shard] += piece.n_words
    book_blocks = [
        quotas["books", shard] / RECIPE.block_words for shard in range(RECIPE.shards)
    ]
    assert (
        all(blocks.is_integer() for blocks in book_blocks[:-1])
        and max(book_blocks) - min(book_blocks) <= 4
    )
    assert {sum(book_blocks) * RECIPE.block_words} == {
        round(row.target) for row in allocated if row.source == "books"
    }


def test_allocation_depends_on_seed_but_not_row_order_or_partitioning(spark, allocated):
    assert sort_rows(
        mixing.allocate_documents(
            create_docs_df(spark, ROWS[::-1], 5), RECIPE
        ).collect()
    ) == sort_rows(allocated)
    assert sort_rows(
        mixing.allocate_documents(
            create_docs_df(spark, ROWS), replace(RECIPE, seed=1)
        ).collect()
    ) != sort_rows(allocated)


def test_mixed_corpus_word_counts_match_allocation(spark, allocated):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, ROWS), "size", "target", "lap", "tape"
    )
    mixed_df = mixing.mix(docs_df, RECIPE)
    word_count_diffs = Counter()
    for row in mixed_df.collect():
        assert row.size == "mine"
        word_count_diffs[row.doc_id] += size(row.text)
    for row in allocated:
        word_count_diffs[row.doc_id] -= row.taken
    assert mixed_df.columns == [*docs_df.columns, "shard"] and not any(
        word_count_diffs.values()
    )


def test_pieces_match_word_by_word_reference_allocation(spark, allocated):
    sort_keys = (
        create_docs_df(spark, ROWS)
        .select("doc_id", "text", F.xxhash64(F.lit(0), "doc_id", "text"))
        .collect()
    )
    sort_keys = {
        (doc_id, text): doc_hash % 2**64 for doc_id, text, doc_hash in sort_keys
    }
    sorted_rows = sorted(
        allocated,
        key=lambda row: (
            row.source is None,
            row.source,
            sort_keys[row.doc_id, row.text],
        ),
    )
    targets = {row.source: round(row.target) for row in sorted_rows}
    word_streams = {}
    for source, target in targets.items():
        source_words = [
            (row.doc_id, word)
            for row in sorted_rows
            if row.source == source
            for word in range(row.size)
        ]
        start_block = (
            xxh3_64_intdigest(b"null" if source is None else f"={source}".encode()) >> 1
        ) % (len(source_words) // 16 or 1)
        word_streams[source] = islice(
            cycle(source_words), 16 * start_block, 16 * start_block + target
        )
    target_blocks = {source: -(-target // 16) for source, target in targets.items()}
    assigned_blocks = Counter()
    expected = Counter()
    for shard in range(RECIPE.shards):
        while (
            assigned_blocks.total()
            < sum(target_blocks.values()) * (shard + 1) // RECIPE.shards
        ):
            source = max(
                target_blocks,
                key=lambda source: target_blocks[source]
                / (2 * assigned_blocks[source] + 1),
            )
            assigned_blocks[source] += 1
            expected.update((shard, *word) for word in islice(word_streams[source], 16))
    pieces = [(row.doc_id, piece) for row in allocated for piece in row.pieces]
    assert (
        Counter(
            (p.shard, doc_id, p.first_word + i)
            for doc_id, p in pieces
            for i in range(p.n_words)
        )
        == expected
    )
    start_shards = [
        (row.doc_id, next(epoch_pieces).shard)
        for row in allocated
        for _, epoch_pieces in groupby(row.pieces, lambda p: p.turn)
    ]
    assert sort_rows(
        mixing.mix(create_docs_df(spark, ROWS), RECIPE)
        .select("doc_id", "shard")
        .collect()
    ) == sort_rows(start_shards)


def test_sampling_is_deterministic_for_rows_differing_only_in_extra_column(spark):
    rows = [(1, "one two", "web", note) for note in range(40)]
    input_dfs = (
        spark.createDataFrame(ordered_rows, ["doc_id", "text", "source", "note"])
        for ordered_rows in (rows, rows[::-1])
    )
    forward_result, reversed_result = (
        sort_rows(
            mixing.mix(docs_df, mixing.MixConfig({"web": 1}, volume=0.5)).collect()
        )
        for docs_df in input_dfs
    )
    assert forward_result == reversed_result and len(forward_result) == 20


def test_small_source_reaches_its_target(spark, tmp_path):
    report_df = (
        jobs.source_mix(spark, write_documents(spark, tmp_path, ROWS))
        .groupBy("source", "target")
        .sum("taken")
    )
    assert all(
        sampled_words == pytest.approx(target, abs=1, rel=0.005)
        for _, target, sampled_words in report_df.collect()
    )


def test_small_source_preserves_block_alignment_of_other_sources(spark):
    pieces_df = (
        mixing.allocate_documents(create_docs_df(spark, ROWS), jobs.RECIPE)
        .filter("source = 'books'")
        .select(F.inline("pieces"))
    )
    *aligned_counts, last_count = (
        word_count
        for _, word_count in pieces_df.groupBy("shard")
        .sum("n_words")
        .orderBy("shard")
        .collect()
    )
    assert (
        len(aligned_counts) > 10
        and all(word_count % 2048 == 0 for word_count in aligned_counts)
        and last_count % 2048
    )


def test_unlisted_sources_are_excluded(spark):
    mixed_df = mixing.mix(
        create_docs_df(spark, ROWS), mixing.MixConfig({"news": 1, None: 1}, volume=0.02)
    )
    assert {row.source for row in mixed_df.collect()} == {"news", None}


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "web")]])
def test_empty_or_blank_input_allocates_no_words(spark, rows):
    assert [
        row.taken
        for row in mixing.allocate_documents(
            create_docs_df(spark, rows), RECIPE
        ).collect()
    ] == [0] * len(rows)
