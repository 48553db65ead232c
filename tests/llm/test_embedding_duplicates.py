import math

import numpy as np
import pytest

from cartilha.llm.embedding_duplicates import (
    EmbeddingDeduplicator,
    find_similar_pairs,
    compute_principal_axes,
)
from tests.llm.support import reference_component_labels, with_conflicting_columns
from tests.support import assert_rows_equal, table

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_clustered_unit_vectors(count: int, dimensions: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(count // 8, dimensions))
    vectors = centroids[
        rng.integers(len(centroids), size=count) * (rng.random(count) < 0.7)
    ]
    vectors = vectors + rng.normal(size=vectors.shape) * rng.uniform(
        0.05, 0.5, (count, 1)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("dimensions", [1, 3, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.93, 0.995])
def test_pruned_search_matches_brute_force(dimensions, threshold):
    left, right = np.split(make_clustered_unit_vectors(600, dimensions, seed=1), [200])
    expected = np.nonzero(left @ right.T >= threshold)
    assert np.array_equal(find_similar_pairs(left, right, threshold), expected)


def test_first_principal_axis_is_dominant_direction(spark):
    vectors = [([1.0, 1.0, 0.1 * sign],) for sign in (1, -1)] + [([0.0, 2.0],)]
    axes = compute_principal_axes(table(spark, "vector array<double>", *vectors))
    assert np.abs(axes[3][:, 0]) == pytest.approx([0.5**0.5, 0.5**0.5, 0])
    assert np.abs(axes[2][:, 0]) == pytest.approx([0, 1])


@pytest.mark.parametrize("block_rows", [2048, 40])
def test_degrees_and_components_match_brute_force(spark, block_rows):
    vectors = make_clustered_unit_vectors(400, 24, seed=2)
    vectors = np.vstack([vectors, vectors[:60], np.tile(vectors[0], (40, 1))])
    labels = np.arange(len(vectors)) % 2
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    components = reference_component_labels(
        len(vectors), np.argwhere(adjacency).tolist()
    )
    rows = [
        (n, (vector * (1 + n % 4)).tolist(), n % 2) for n, vector in enumerate(vectors)
    ]
    assert_rows_equal(
        EmbeddingDeduplicator(block_rows=block_rows).components(
            table(spark, EMBEDDINGS_SCHEMA, *rows)
        ),
        [
            (n, int(adjacency[n].sum()) - 1, component, n == component)
            for n, component in enumerate(components)
        ],
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *[(n, vector, 0) for n, vector in enumerate(invalid_vectors)],
        *[(n, [1.0, 0.0], None) for n in (12, 13)],
        (14, [1.0, 0.0, 0.0], 0),
        *[(20, [1e300, 0.0], 0)] * 2,
        (21, [1e-300, -0.0], 0),
        (None, [1.0, 0.0], 0),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, *rows), "vector", "node", "kept", "block"
    )
    duplicates = [*[(20, 3, 20, True)] * 2, (21, 3, 20, False), (None, 3, 20, False)]
    singletons = [(n, 0, n, True) for n in range(15)]
    assert_rows_equal(
        EmbeddingDeduplicator().components(embeddings_df), singletons + duplicates
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        EmbeddingDeduplicator().components(table(spark, EMBEDDINGS_SCHEMA)).collect()
        == []
    )
