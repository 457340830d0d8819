"""Pivot-based vector shards and top-k search within one shard (Jagadish et al., 2005).

For distance d, 2 q·x = |q|² + |x|² - d(q, x)². By the triangle inequality, d(q, x) is at least
|d(q, p) - d(x, p)| for any pivot p. An annulus around p with a known maximum vector norm therefore
has a score upper bound, which decreases as its gap from the query's pivot distance grows.
"""

from typing import NamedTuple

import numpy as np

from viewmart.llm.arrays import flag_changes, concat_ranges

# Lower scores are clamped to this value. They only matter if a query has too few better hits.
MIN_SCORE = np.iinfo(np.int64).min
OVERFLOW_MESSAGE = "the score of query %s and vector %s overflows 64 bits"

_VECTORS_PER_ANNULUS = 256
# Pads the bounds so that rounding error can only cause an extra scan, never a missed hit.
_TOLERANCE = 1e-6
# Integer multiplication and addition are exact in float64 below this limit.
_FLOAT64_EXACT_LIMIT = 2.0**52
# If the product of two norms is below this limit, the score fits in int64 with a rounding margin.
_INT64_SAFE_LIMIT = 2.0**62


class Packed(NamedTuple):
    """A matrix of integer vectors, one per row, with their ids."""

    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def from_bytes(cls, content: bytes, dimension: int) -> "Packed":
        item_size = content[0]
        count = (len(content) - 1) // (8 + item_size * dimension)
        vectors = np.frombuffer(content, f"<i{item_size}", offset=1 + 8 * count)
        return cls(
            np.frombuffer(content, "<i8", count, 1), vectors.reshape(count, dimension)
        )

    def to_bytes(self) -> bytes:
        """Serialize using the smallest signed integer dtype that fits every component."""
        dtype = np.min_scalar_type(
            -int(np.abs(self.vectors.astype(np.int64)).max(initial=0)) - 1
        )
        return (
            bytes([dtype.itemsize])
            + self.ids.tobytes()
            + self.vectors.astype(dtype).tobytes()
        )

    def take(self, rows: np.ndarray | slice) -> "Packed":
        return Packed(self.ids[rows], self.vectors[rows])

    def distances(self, point: np.ndarray | float = 0.0) -> np.ndarray:
        return np.linalg.norm(self.vectors - point, axis=1)


class Hits(NamedTuple):
    """Search results as parallel arrays of query row index, candidate id and score."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def score_upper_bound(
    norms: np.ndarray,
    distances: np.ndarray,
    inner_radius: np.ndarray,
    outer_radius: np.ndarray,
    max_norm: float,
) -> np.ndarray:
    """Return each query's score upper bound in an annulus, given its norm and pivot distance."""
    gap = np.maximum(np.maximum(inner_radius - distances, distances - outer_radius), 0)
    bound = np.minimum((norms**2 + max_norm**2 - gap**2) / 2, norms * max_norm)
    return bound + _TOLERANCE * (1 + norms + max_norm + distances + outer_radius) ** 2


def search_radius(
    norms: np.ndarray,
    distances: np.ndarray,
    thresholds: np.ndarray,
    outer_radius: float,
    max_norm: float,
) -> np.ndarray:
    """Return the gap beyond which ``score_upper_bound`` falls below each query's threshold."""
    slack = _TOLERANCE * (1 + norms + max_norm + distances + outer_radius) ** 2
    return np.sqrt(np.maximum(norms**2 + max_norm**2 + 2 * (slack - thresholds), 0))


def search_shard(
    queries: Packed, thresholds: np.ndarray, shard: Packed, pivot: np.ndarray, k: int
) -> tuple[Hits, np.ndarray]:
    """Return each query's top ``k`` hits that meet its score threshold, and the updated thresholds.

    Annuli are scanned outwards from the queries' median pivot distance. A query skips any annulus
    whose upper bound is below its threshold, and the threshold rises as better hits are found.
    """
    query_norms = queries.distances()
    distances = queries.distances(pivot)
    radii = shard.distances(pivot)
    shard_norms = shard.distances()
    dtype = (
        float
        if query_norms.max() * shard_norms.max() < _FLOAT64_EXACT_LIMIT
        else np.int64
    )
    query_vectors = queries.vectors.astype(dtype)
    thresholds = thresholds.copy()
    top_hits = Hits(*np.zeros((3, 0), np.int64))
    starts = np.arange(0, len(radii), _VECTORS_PER_ANNULUS)
    for start in starts[np.argsort(np.abs(radii[starts] - np.median(distances)))]:
        annulus = slice(start, start + _VECTORS_PER_ANNULUS)
        extent = radii[annulus].min(), radii[annulus].max(), shard_norms[annulus].max()
        active = np.flatnonzero(
            score_upper_bound(query_norms, distances, *extent) >= thresholds
        )
        if not len(active):
            continue
        scores = (
            query_vectors[active] @ shard.vectors[annulus].astype(dtype).T
        ).astype(np.int64)
        if query_norms.max() * shard_norms[annulus].max() >= _INT64_SAFE_LIMIT:
            _recompute_overflowed_scores(
                scores, queries.take(active), shard.take(annulus)
            )
        rows, columns = np.nonzero(scores >= thresholds[active, None])
        new_hits = Hits(
            active[rows], shard.ids[annulus][columns], scores[rows, columns]
        )
        not_self = queries.ids[new_hits.rows] != new_hits.ids
        top_hits = Hits(
            *(np.append(old, new[not_self]) for old, new in zip(top_hits, new_hits))
        )
        top_hits, ranks = _select_top_k(top_hits, k)
        thresholds[top_hits.rows[ranks == k - 1]] = top_hits.scores[ranks == k - 1]
    return top_hits, thresholds


def _recompute_overflowed_scores(
    scores: np.ndarray, queries: Packed, candidates: Packed
) -> None:
    """Recompute in place, with arbitrary-precision integers, scores that may have overflowed."""
    may_overflow = (
        np.outer(queries.distances(), candidates.distances()) >= _INT64_SAFE_LIMIT
    )
    may_overflow &= queries.ids[:, None] != candidates.ids
    for row in np.flatnonzero(may_overflow.any(axis=1)):
        affected = candidates.take(may_overflow[row])
        exact_scores = affected.vectors.astype(object) @ queries.vectors[row].astype(
            object
        )
        if exact_scores.max() > np.iinfo(np.int64).max:
            raise OverflowError(
                OVERFLOW_MESSAGE
                % (queries.ids[row], affected.ids[exact_scores.argmax()])
            )
        scores[row, may_overflow[row]] = np.maximum(exact_scores, MIN_SCORE)


def _select_top_k(hits: Hits, k: int) -> tuple[Hits, np.ndarray]:
    """Return each query's top ``k`` hits and their zero-based ranks. Ties go to the smaller id."""
    # Bitwise NOT reverses the sort order like negation does, but cannot overflow.
    order = np.lexsort((hits.ids, ~hits.scores, hits.rows))
    ranks = concat_ranges(
        0, np.diff(np.flatnonzero(flag_changes(hits.rows[order])), append=len(order))
    )
    return Hits(*(column[order[ranks < k]] for column in hits)), ranks[ranks < k]
