from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.llm.near_duplicates import MinHashDeduplicator
from cartilha.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    count_shingles,
)
from cartilha.operators.components import connected_components
from tests.llm.support import (
    DOCS_SCHEMA,
    create_documents_df,
    replace_random_words,
    create_edge_case_documents,
    make_text,
    reference_component_labels,
)
from tests.support import assert_rows_equal, table


def counted(text: str, width: int) -> Counter:
    words = text.lower().split()
    return Counter(
        tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))
    )


def reference_probability_jaccard(x: Counter, y: Counter) -> float:
    weight_pair_counts = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count
        / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weight_pair_counts.items())
        for (xi, yi), count in weight_pair_counts.items()
        if xi and yi
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abA \n", max_size=40), min_size=2, max_size=2), st.integers(1, 3)
)
def test_probability_jaccard_matches_reference(texts, width):
    bags = count_shingles(pa.array(texts), width)
    expected = reference_probability_jaccard(*[counted(text, width) for text in texts])
    assert probability_jaccard(bags.bag(0), bags.bag(1)) == pytest.approx(expected)


@pytest.mark.parametrize(
    "texts",
    [
        ["a a a a a a b c", "a b b b c d"],
        ["a b", "a a b b"],
        ["a", "b"],
        [make_text(3000, seed=1), make_text(4000, seed=1)],
    ],
    ids=["weighted", "scaled", "disjoint", "long"],
)
def test_signature_collision_rate_approximates_similarity(texts):
    first, second = compute_signatures(count_shingles(pa.array(texts), 1), slots=8000)
    expected = reference_probability_jaccard(*[counted(text, 1) for text in texts])
    assert np.mean(first == second) == pytest.approx(expected, abs=0.02)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", make_text(9, 1), make_text(5000, 2)]
    unbatched = [
        compute_signatures(count_shingles(pa.array([text]), 5), 64)[0] for text in texts
    ]
    assert np.array_equal(
        compute_signatures(count_shingles(pa.array(texts), 5), 64), unbatched
    )


@pytest.fixture(scope="module")
def corpus() -> tuple[list[str], list[int]]:
    """Return texts and class ids for loose clusters, an edit chain, a shared passage and weight-only changes."""
    base = make_text(150, 1)
    passage = make_text(90, 2)
    chain = [make_text(150, 3)]
    for step in range(8):
        chain.append(replace_random_words(chain[-1], 2, seed=500 + step))
    texts = [
        *[replace_random_words(base, 1 + seed % 5, seed) for seed in range(70)],
        *[f"{passage} {make_text(8 + seed % 12, 200 + seed)}" for seed in range(40)],
        *chain,
        *[make_text(60, 4), make_text(60, 4).upper()] * 20,
        *[make_text(40, 5) + " la" * repeats for repeats in (5, 6, 80)],
        make_text(44, 6),
        make_text(54, 6),
        *[make_text(50, 300 + seed) for seed in range(20)],
    ]
    bags = [counted(text, 5) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if reference_probability_jaccard(bags[a], bags[b]) >= 0.8 - 1e-12
    ]
    return texts, reference_component_labels(len(texts), edges)


@pytest.mark.parametrize(
    "block_bytes", [2**22, 12_000], ids=["whole buckets", "tiled buckets"]
)
def test_duplicate_classes_match_brute_force(spark, corpus, block_bytes):
    texts, class_ids = corpus
    result_df = MinHashDeduplicator(block_bytes=block_bytes).classes(
        create_documents_df(spark, texts)
    )
    expected = [
        (n, class_id, class_ids.count(class_id), n == class_id)
        for n, class_id in enumerate(class_ids)
    ]
    assert_rows_equal(result_df, expected)


def test_finds_duplicates_across_blocks_of_same_bucket(spark):
    passage = make_text(300, 1)
    suffixes = [make_text(50, 10 + pair) for pair in range(30)]
    texts = [
        f"{passage} {suffix} {last_word}"
        for suffix in suffixes
        for last_word in ("one", "two")
    ]
    deduplicator = MinHashDeduplicator(bands=1, band_slots=1, block_bytes=20_000)
    result_df = deduplicator.classes(create_documents_df(spark, texts)).select(
        "doc_id", "class_id"
    )
    assert_rows_equal(result_df, [(n, n - n % 2) for n in range(60)])


def test_large_near_duplicate_cluster_uses_few_edges_per_document(spark, monkeypatch):
    edge_counts = []

    def connected_components_spy(edges_df):
        edge_counts.append(edges_df.count())
        return connected_components(edges_df)

    monkeypatch.setattr(
        "cartilha.llm.tiles.connected_components", connected_components_spy
    )
    texts = [replace_random_words(make_text(200, 1), 1, seed) for seed in range(300)]
    result_df = MinHashDeduplicator(block_bytes=200_000).classes(
        create_documents_df(spark, texts)
    )
    assert_rows_equal(result_df, [(n, 0, 300, n == 0) for n in range(300)])
    assert sum(edge_counts) < 5 * len(texts)


def test_handles_edge_case_rows(spark):
    docs_df = create_edge_case_documents(
        spark, "digest", "keeper", "node", "class_id", "buckets"
    )
    blank_rows = [(1, 1, 3, True), (2, 1, 3, False), (3, 1, 3, False)]
    non_blank_rows = [
        (None, None, 1, True),
        *[(5, 5, 2, True), (6, 6, 1, True)] * 2,
        (7, 7, 1, True),
    ]
    assert_rows_equal(
        MinHashDeduplicator().classes(docs_df), blank_rows + non_blank_rows
    )
    deduplicated_df = MinHashDeduplicator().drop(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "digest"),
        [(n, "clash") for n in (1, None, 5, 6, 6, 7)],
    )


def test_empty_input_returns_no_rows(spark):
    assert MinHashDeduplicator().classes(table(spark, DOCS_SCHEMA)).collect() == []
