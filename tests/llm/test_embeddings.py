from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from meterbook.llm import embeddings
from meterbook.llm.embeddings import FilterConfig, ProductCode, near_duplicate_vectors
from meterbook.llm.families import compare_visits
from tests.llm.corpus import min_reachable_ids, with_conflicting_columns
from tests.support import collect_sorted_rows

EMBEDDING_TYPE = pa.struct(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_embeddings_df(spark, rows: list[tuple]):
    table = pa.Table.from_struct_array(pa.array(rows, EMBEDDING_TYPE))
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_list_decoding_returns_exactly_the_directions_above_threshold():
    code = ProductCode(20, FilterConfig(blocks=3, codewords=6), 0, 0.9)
    points = normalize_rows(np.random.default_rng(1).normal(size=(60, 20)))
    choices = product(range(6), repeat=3)
    directions = np.array(
        [
            np.concatenate([code.codewords[b, :, w] for b, w in enumerate(words)])
            for words in choices
        ]
    )
    scores = points @ code.rotation @ directions.T
    thresholds = np.minimum(
        code.height, scores.max(axis=1, keepdims=True) - code.margin
    )
    assert sorted(zip(*code.decode(points))) == sorted(
        zip(*np.nonzero(scores >= thresholds))
    )


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_pairs_at_the_threshold_share_a_filter(dimensions):
    rng = np.random.default_rng(2)
    left = normalize_rows(rng.normal(size=(2000, dimensions)))
    noise = rng.normal(size=(2000, dimensions))
    right = 0.98 * left + (1 - 0.98**2) ** 0.5 * normalize_rows(
        noise - left * (noise * left).sum(axis=1, keepdims=True)
    )
    codes = [
        ProductCode(dimensions, FilterConfig(), code_index, 0.98)
        for code_index in range(FilterConfig().codes)
    ]
    colliding_rows = {
        row
        for code in codes
        for row, _ in set(zip(*code.decode(left))) & set(zip(*code.decode(right)))
    }
    assert len(colliding_rows) >= 1998


@pytest.mark.parametrize("tile_vectors", [1024, 25])
def test_near_duplicates_match_brute_force_regardless_of_tile_size(spark, tile_vectors):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(40, 32))[np.minimum(rng.integers(0, 60, 400), 39)]
    points = centroids + rng.choice([0, 0.03, 0.1, 0.15, 0.2], (400, 1)) * rng.normal(
        size=(400, 32)
    )
    labels = rng.integers(0, 2, 400)
    adjacency = (
        (normalize_rows(points) @ normalize_rows(points).T >= 0.98)
        & (labels == labels[:, None])
        & ~np.eye(400, dtype=bool)
    )
    component_ids = min_reachable_ids(
        list(range(400)), list(zip(*np.nonzero(adjacency)))
    )
    result_df = near_duplicate_vectors(
        make_embeddings_df(spark, list(zip(range(400), points, labels))),
        tile_vectors=tile_vectors,
    )
    assert collect_sorted_rows(result_df) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(400)
    ]


def test_invalid_vectors_match_nothing_and_duplicates_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)] + [
        (20, [1, 2], None),
        (21, [1, 2], None),
    ]
    rows += [
        (22, [1, 2, 0], 1),
        (30, [1, 2], 1),
        (30, [1, 2], 1),
        (31, [1e200, 2e200], 1),
        (None, [1e-200, 2e-200], 1),
    ]
    singletons = [(n, 0, n, True) for n in [*range(12), 20, 21, 22]]
    expected = [
        (None, 3, 30, False),
        *singletons,
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
    ]
    assert (
        collect_sorted_rows(near_duplicate_vectors(make_embeddings_df(spark, rows)))
        == expected
    )
    assert near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    slopes = np.float32((1 / 0.98**2 - 1) ** 0.5) + np.arange(
        -4, 5, dtype=np.float32
    ) * np.float32(2**-26)
    rows = [
        (2 * n + side, [1.0, side * float(slope)], n)
        for n, slope in enumerate(slopes)
        for side in (0, 1)
    ]
    rows += [
        (100 + n, vector, 0)
        for n, vector in enumerate([[1.0, None], [-np.inf, 1.0], [0.0, -0.0]] * 2)
    ]
    float32_df = make_embeddings_df(spark, rows).selectExpr(
        "vec_id", "cast(embedding AS array<float>) AS embedding", "label"
    )
    is_match = 1 / np.hypot(1, slopes.astype(np.float64)) >= 0.98
    assert 0 < is_match.sum() < len(slopes)
    assert [
        row[1] for row in collect_sorted_rows(near_duplicate_vectors(float32_df))
    ] == [*np.repeat(is_match, 2), *[0] * 6]


def test_subclusters_are_counted_exactly_without_pairwise_tile_comparisons(
    spark, monkeypatch
):
    tile_pair_counts = []

    def compare_visits_spy(members, visits, *args):
        tile_pair_counts.append(
            visits.selectExpr("nvl(sum(host_weight), 0)").first()[0]
        )
        return compare_visits(members, visits, *args)

    monkeypatch.setattr(embeddings, "compare_visits", compare_visits_spy)
    rng, size = np.random.default_rng(4), 1200
    # Six variants of one vector, only some of which match each other. Each has near-duplicates, and a few rows are outliers.
    variants = (
        np.eye(32)[0]
        + np.eye(32)[1:7] * np.array([0.1, 0.11, 0.12, 0.13, 0.19, 0.2])[:, None]
    )
    noise_scale = np.where(np.arange(size) < 20, 0.02, 0.0001)[:, None]
    points = variants[rng.integers(0, 6, size)] + noise_scale * rng.normal(
        size=(size, 32)
    )
    points[-100:] = points[:100]
    adjacency = (normalize_rows(points) @ normalize_rows(points).T >= 0.98) & ~np.eye(
        size, dtype=bool
    )
    component_ids = min_reachable_ids(
        list(range(size)), np.argwhere(np.triu(adjacency)).tolist()
    )
    result_df = near_duplicate_vectors(
        make_embeddings_df(spark, [(n, point, 1) for n, point in enumerate(points)]),
        tile_vectors=100,
    )
    assert collect_sorted_rows(result_df) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(size)
    ]
    assert tile_pair_counts[0] < 20 * size


def test_large_noisy_cluster_matches_brute_force(spark):
    points = np.array([1.0, 0, 0]) + 0.12 * np.random.default_rng(5).normal(
        size=(600, 3)
    )
    adjacency = (normalize_rows(points) @ normalize_rows(points).T >= 0.98) & ~np.eye(
        600, dtype=bool
    )
    component_ids = min_reachable_ids(
        list(range(600)), np.argwhere(np.triu(adjacency)).tolist()
    )
    result_df = near_duplicate_vectors(
        make_embeddings_df(spark, [(n, point, 1) for n, point in enumerate(points)]),
        tile_vectors=40,
    )
    assert collect_sorted_rows(result_df) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(600)
    ]
