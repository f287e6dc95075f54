import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    sort_rows,
    with_conflicting_columns,
    write_documents,
)
from tickloom.llm import jobs, near_duplicates
from tickloom.llm.components import find_component_roots
from tickloom.llm.probminhash import (
    unique_shingle_odds,
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from tickloom.llm.scratch import scratch


def shingle_counts(text):
    words = (text or "").lower().encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def similarity(x, y):
    weight_pair_counts = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count
        / sum(
            n * max(other_x / weight_x, other_y / weight_y)
            for (other_x, other_y), n in weight_pair_counts.items()
        )
        for (weight_x, weight_y), count in weight_pair_counts.items()
        if weight_x and weight_y
    )


def reference_components(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        merged = components[src] | components[dst]
        for node in merged:
            components[node] = merged
    return components


def edited(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "texts",
    [
        (generate_text(0, 200), edited(generate_text(0, 200), 5, 0)),
        (generate_text(0, 40) + " la" * 60, generate_text(0, 40) + " la" * 9),
        (generate_text(1, 24) * 3, generate_text(1, 30).title()),
        ("one two", "ONE  two"),
        ("one two", "one two three"),
    ],
    ids=["edited", "weighted", "repeated", "short", "different"],
)
def test_signatures_approximate_exact_similarity(texts):
    shingles = weighted_shingles(pa.array(texts), 5)
    expected = similarity(*map(shingle_counts, texts))
    left_signature, right_signature = compute_signatures(shingles, 4096)
    assert probability_jaccard(shingles, 0, 1) == pytest.approx(expected)
    assert 1 / (1 + unique_shingle_odds(shingles).sum()) >= expected - 1e-12
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.03
    )
    assert (
        compute_signatures(weighted_shingles(pa.array(texts[1:]), 5), 4096)
        == right_signature
    ).all()


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(nodes[:39], nodes[1:40], strict=True),
        *((max(nodes[40:]), node) for node in sorted(nodes[40:])[:-1]),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    with scratch(spark, "test") as materialize:
        roots = dict(find_component_roots(edges_df, materialize).collect())
    assert [roots.get(node, node) for node in range(60)] == list(
        map(min, reference_components(60, edges))
    )


def test_duplicate_classes_match_all_pairs_comparison(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 8)
    texts = [edited(generate_text(i % 6, 150), i % 7, i) for i in range(90)]
    texts += [
        f"{generate_text('common', 100)} {generate_text(i % 25, 14 + i % 9)}"
        for i in range(75)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    counts = [shingle_counts(row[1]) for row in rows]
    edges = [
        (left, right)
        for left, right in combinations(range(len(rows)), 2)
        if not counts[left].keys().isdisjoint(counts[right].keys())
        and similarity(counts[left], counts[right]) >= 0.8 - 1e-9
    ]
    expected = [
        (
            row[0],
            min((rows[i][0] for i in members if rows[i][0] is not None), default=None),
            len(members),
        )
        for row, members in zip(
            rows, reference_components(len(rows), edges), strict=True
        )
    ]
    actual = jobs.near_duplicate_classes(
        spark, write_documents(spark, tmp_path, rows)
    ).collect()
    assert sort_rows(row[:3] for row in actual) == sort_rows(expected)


def test_finds_duplicates_when_neither_is_the_bucket_representative(spark):
    """With a single band of one register, most of these texts hash to the same LSH bucket."""
    texts = [
        f"{generate_text('common', 100)} {generate_text(i // 2, 30)}" + " " * (i % 2)
        for i in range(40)
    ]
    single_band_config = near_duplicates.SimilarityConfig(bands=1, band_registers=1)
    actual = near_duplicates.duplicate_classes(
        create_docs_df(spark, enumerate(texts)), single_band_config
    ).collect()
    assert sorted(actual) == [(i, i - i % 2, 2) for i in range(40)]


def test_shared_boilerplate_does_not_cause_quadratic_comparisons(spark, monkeypatch):
    original_cells = near_duplicates._cells
    cell_row_counts = []
    monkeypatch.setattr(near_duplicates, "TILE", 16)
    monkeypatch.setattr(
        near_duplicates,
        "_cells",
        lambda df: cell_row_counts.append(original_cells(df).count())
        or original_cells(df),
    )
    for num_docs in (300, 1200):
        texts = [
            f"{generate_text('common', 100)} {' '.join(f'own{i}x{j}' for j in range(16))}"
            for i in range(num_docs)
        ]
        rows = [*enumerate(texts), (num_docs, texts[7] + " more")]
        actual = (
            near_duplicates.duplicate_classes(create_docs_df(spark, rows))
            .filter("class_size > 1")
            .collect()
        )
        assert sorted(actual) == [(7, 7, 2), (num_docs, 7, 2)]
    assert cell_row_counts[1] <= 5 * cell_row_counts[0]


def test_deduplication_keeps_one_unchanged_row_per_class(spark):
    text = generate_text(0, 200)
    rows = [
        (5, text),
        (3, edited(text, 1, 0)),
        (3, edited(text, 1, 0)),
        (3, generate_text(1, 60)),
        (None, text),
        (7, None),
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, rows), "id", "digest", "twin"
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == sort_rows(
        [rows[1], rows[3], rows[5]]
    )


def test_empty_table(spark):
    assert near_duplicates.duplicate_classes(create_docs_df(spark, [])).isEmpty()
