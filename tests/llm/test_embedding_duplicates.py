import math

import numpy as np
import pytest

from staycast.llm import queries
from staycast.llm.cell_join import quantize_int8, get_candidate_mask
from staycast.llm.embedding_duplicates import (
    IndexSettings,
    group_similar_embeddings,
    measure_recall,
)
from staycast.llm.multi_index import MultiIndex, perturb_vectors
from staycast.operators.sizing import local_table
from tests.llm.samples import (
    read_rows,
    reference_connected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    return (unit(vectors) @ unit(vectors).T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def test_nearest_cells_are_sorted_by_distance():
    rng = np.random.default_rng(0)
    vectors = unit(rng.normal(size=(200, 7)))
    index = MultiIndex.fit(vectors, 5, rng)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    expected = np.argsort(((vectors[:, None] - centroids) ** 2).sum(axis=2), axis=1)
    assert (index.nearest_cells(vectors, 25) == expected).all()


@pytest.mark.parametrize("pairs", [2, 4, 10])
def test_calibrated_depth_meets_target_recall_when_codebooks_overfit(pairs):
    for seed in range(20):
        rng = np.random.default_rng(seed)
        base = unit(rng.normal(size=(pairs, 64)))
        vectors = np.vstack([base, perturb_vectors(base, 0.905, rng)])
        index = MultiIndex.fit(vectors, 8, rng)
        cells = index.nearest_cells(
            vectors, index.calibrate_depth(vectors, 0.9, 0.95, rng)
        )
        is_probed = (cells[:, :, None] == cells[:, 0]).any(axis=1)
        assert (is_probed | is_probed.T)[
            reference_adjacency_matrix(vectors)
        ].mean() >= 0.95


@pytest.mark.parametrize("length", [2, 7, 64, 1_024])
@pytest.mark.parametrize("threshold", [0.5, 0.9, 0.9999])
def test_candidate_mask_keeps_pairs_at_threshold(length, threshold):
    rng = np.random.default_rng(length)
    # With heavy tails, most components use only a few of the 255 quantization levels.
    vectors = unit(rng.standard_t(1.5, size=(300, length)))
    for pair in zip(vectors, perturb_vectors(vectors, threshold, rng)):
        codes = quantize_int8(np.array(pair))
        assert get_candidate_mask(
            codes, np.arange(2), np.array([True, False]), threshold
        ).all()


def test_candidate_mask_excludes_dissimilar_vectors_and_self_matches():
    vectors = unit(np.random.default_rng(3).normal(size=(400, 64)))
    vectors[399] = vectors[0] + 0.01
    codes = quantize_int8(np.vstack([vectors, vectors]))
    nodes = np.tile(np.arange(400), 2)
    candidate_mask = get_candidate_mask(
        codes, nodes, np.repeat([True, False], 400), 0.9
    )
    assert nodes[candidate_mask].tolist() == [0, 399, 0, 399]
    for join_side in (True, False):
        assert not get_candidate_mask(codes, nodes, np.full(800, join_side), 0.9).any()


def test_dense_clusters_spanning_tiles_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centroids = unit(rng.normal(size=(3, 16)))
    vectors = np.vstack(
        [
            rng.normal(size=(300, 16)),
            centroids[0] + 0.02 * rng.normal(size=(150, 16)),
            centroids[1] + 0.07 * rng.normal(size=(100, 16)),
            np.repeat(centroids, 20, axis=0),
            3 * centroids,
        ]
    )
    embeddings_df = local_table(spark, enumerate(vectors.tolist()), SCHEMA)
    settings = IndexSettings(target_recall=1.0, tile_side=25)
    adjacency = reference_adjacency_matrix(vectors)
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [(n, adjacency[n].sum(), root, n == root) for n, root in roots.items()]
    assert (
        sorted(
            map(
                tuple,
                group_similar_embeddings(embeddings_df, settings=settings).collect(),
            )
        )
        == expected
    )


def test_recall_on_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(2)
    base = unit(rng.normal(size=(1_500, 64)))
    direction = rng.normal(size=(1_500, 64))
    direction = unit(direction - base * (direction * base).sum(axis=1, keepdims=True))
    cosine = np.repeat([[0.9001], [0.8999]], [1_000, 500], axis=0)
    vectors = np.vstack([base, cosine * base + np.sqrt(1 - cosine**2) * direction])
    embeddings_df = local_table(spark, enumerate(vectors.tolist()), SCHEMA)
    groups_df = group_similar_embeddings(embeddings_df)
    actual = np.array([row.n_links for row in sorted(groups_df.collect())])
    expected = reference_adjacency_matrix(vectors).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.9 * expected.sum()
    assert measure_recall(embeddings_df, groups_df, probes=3_000) == pytest.approx(
        actual.sum() / expected.sum()
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
    ]
    rows += [
        (None, [2.0, 0.1]),
        (22, [1.0, 0.0, 0.0]),
        (23, [3.0]),
        (24, [1.0]),
        (25, [-1.0]),
    ]
    actual = group_similar_embeddings(
        with_conflicting_columns(local_table(spark, rows, SCHEMA))
    ).collect()
    expected = [(n, 0, n, True) for n in (*range(12), 22, 25)] + [(20, 3, 20, True)]
    expected += [(n, 3, 20, False) for n in (21, 21, None)] + [
        (23, 1, 23, True),
        (24, 1, 23, False),
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert group_similar_embeddings(local_table(spark, [], SCHEMA)).count() == 0


def test_query_does_not_group_dissimilar_vectors(spark, odd_corpus):
    expected = [
        (row["vec_id"], 0, row["vec_id"], True)
        for row in read_rows(odd_corpus, "embeddings")
    ]
    assert (
        sorted(map(tuple, queries.embedding_duplicates(spark, odd_corpus).collect()))
        == expected
    )
