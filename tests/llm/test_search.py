import math

import numpy as np
import pytest

from tests.llm.samples import SCALE_FACTOR, read_sample_rows
from tests.support import get_sample_dir, sorted_rows
from viewmart.llm.reports import nearest_vectors
from viewmart.llm.search.index import PivotIndex, quantise
from viewmart.llm.search.shards import Packed, score_upper_bound

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, k, query_stride):
    vectors = {
        vec_id: [math.floor(64 * x) for x in embedding] for vec_id, embedding in rows
    }
    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in sorted(vectors.items())
        if query_id % query_stride == 0
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-sum(x * y for x, y in zip(query, vector)), vec_id)
                for vec_id, vector in vectors.items()
                if vec_id != query_id
            )[:k],
            start=1,
        )
    ]


def search(embeddings_df, k, query_stride, **index_options):
    vectors_df = quantise(embeddings_df)
    queries_df = vectors_df.filter(f"vec_id % {query_stride} = 0")
    return sorted_rows(
        PivotIndex.build(vectors_df, **index_options).search(
            queries_df, k, block_queries=16
        )
    )


@pytest.mark.parametrize(
    "width, spread, shard_vectors", [(2, 0.02, 50), (3, 1, 700), (16, 0.1, 8)]
)
def test_matches_brute_force_with_clusters_and_ties(
    table, width, spread, shard_vectors
):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(6, width))[rng.integers(6, size=1_500)]
    points = centroids + spread * rng.normal(size=centroids.shape)
    points[::3] = points[0]
    rows = list(zip((rng.permutation(len(points)) - 200).tolist(), points.tolist()))
    actual = search(
        table(rows, EMBEDDINGS_SCHEMA),
        10,
        15,
        shard_vectors=shard_vectors,
        max_pivots=12,
    )
    assert actual == brute_force_top_k(rows, 10, 15)


def test_score_upper_bound_holds_and_prunes_distant_cluster():
    rng = np.random.default_rng(1)
    near, far = (
        Packed(np.arange(99), offset + rng.integers(-3, 4, (99, 2)))
        for offset in (60, -60)
    )
    for shard, is_candidate in ((near, True), (far, False)):
        pivot = shard.vectors.mean(axis=0)
        shard_stats = 0, shard.distances(pivot).max(), shard.distances().max()
        bounds = score_upper_bound(
            near.distances(), near.distances(pivot), *shard_stats
        )
        assert (bounds >= (near.vectors @ shard.vectors.T).max(axis=1)).all()
        assert ((bounds > 0) == is_candidate).all()


def test_handles_edge_case_rows(table):
    valid_rows = [
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
        (2, [0.5]),
        (3, []),
        (4, [1.0, 1.0, 1.0]),
    ]
    valid_rows += [(5, [2e7 + 1 / 64, 3.0]), (6, [2e7 + 3 / 64, -7.0])]
    invalid_rows = [
        (None, [1.0]),
        (7, None),
        (8, [None]),
        (9, [math.nan]),
        (10, [-math.inf]),
    ]
    embeddings_df = table([*valid_rows, *invalid_rows], EMBEDDINGS_SCHEMA).selectExpr(
        "*", "0 AS vector"
    )
    assert search(embeddings_df, 20, 1) == brute_force_top_k(valid_rows, 20, 1)
    with pytest.raises(Exception, match="vector 11 overflows 64 bits"):
        search(
            table([*valid_rows, *invalid_rows, (11, [1e30])], EMBEDDINGS_SCHEMA), 20, 1
        )


def test_supports_large_norm_vectors_as_queries_and_candidates(table):
    rows = list(enumerate(np.random.default_rng(3).uniform(-1, 1, (60, 3)).tolist()))
    rows += [
        (60, [4e7, 0.5, 0.0]),
        (61, [0.0, 1e15, 0.0]),
        (62, [0.25, 0.0, -1e14 - 0.5]),
    ]
    rows += [(63, [4e7 + 1 / 64, 0.0, 0.0])]
    assert search(
        table(rows, EMBEDDINGS_SCHEMA), 5, 1, shard_vectors=8
    ) == brute_force_top_k(rows, 5, 1)


def test_score_overflow_raises_only_within_top_k(table):
    opposite_vectors = [(0, [1e9]), (1, [-1e9]), (2, [1.0])]
    assert search(
        table(opposite_vectors, EMBEDDINGS_SCHEMA), 1, 1
    ) == brute_force_top_k(opposite_vectors, 1, 1)
    for rows in (opposite_vectors, [(0, [1e9]), (1, [1e9])]):
        with pytest.raises(Exception, match="query 0 and vector 1 overflows 64 bits"):
            search(table(rows, EMBEDDINGS_SCHEMA), 2, 3)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(table, rows):
    assert search(table(rows, EMBEDDINGS_SCHEMA), 3, 1) == []


def test_report_on_sample_corpus(spark):
    expected = brute_force_top_k(
        read_sample_rows("embeddings", "vec_id", "embedding"), 20, 20
    )
    assert sorted_rows(nearest_vectors(spark, get_sample_dir(SCALE_FACTOR))) == expected
