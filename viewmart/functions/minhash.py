"""MinHash LSH banding: similar sets are likely to share a bucket; identical sets share all."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Target per-band collision probability for a pair at the similarity threshold. Rows per band is
# the largest value that still meets it.
_BAND_COLLISION_PROBABILITY = 0.06


def lsh_band_buckets(
    element_hashes: Column | str, threshold: float, miss_rate: float
) -> Column:
    """Compute one LSH bucket per band for a non-empty array of 64-bit hashes.

    Two sets whose Jaccard similarity equals ``threshold`` share no bucket with probability at most
    ``miss_rate``. This needs on the order of a hundred MinHash values per set, which vectorized
    NumPy computes per batch many times faster than Spark's array functions do row by row.
    """
    rows_per_band = max(
        1, int(math.log(_BAND_COLLISION_PROBABILITY) / math.log(threshold))
    )
    num_bands = math.ceil(math.log(miss_rate) / math.log(1 - threshold**rows_per_band))
    # Multiplying by an odd number permutes the 64-bit integers.
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(num_bands, rows_per_band), dtype=np.uint64
        )
        | 1
    )

    @arrow_udf("array<bigint>")
    def compute_buckets(hash_sets: pa.Array) -> pa.Array:
        hashes = hash_sets.flatten().to_numpy().view(np.uint64)
        set_sizes = hash_sets.value_lengths().to_numpy()
        set_starts = np.cumsum(set_sizes) - set_sizes
        buckets = np.zeros((num_bands, len(hash_sets)), np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            buckets[band] += np.minimum.reduceat(hashes * multiplier, set_starts)
        offsets = np.arange(len(hash_sets) + 1) * num_bands
        return pa.ListArray.from_arrays(offsets, buckets.T.ravel().view(np.int64))

    return compute_buckets(element_hashes)
