"""Find near-duplicate embeddings using sorted random projection passes (based on Charikar, 2002).

Each pass computes a random hyperplane signature for every vector, sorts by signature and splits the
result into blocks. Each block is compared with itself and the next block. Vectors with the same leading
bits form a bucket. If a bucket spans more blocks, as a large group of near-duplicates does, those blocks are
also compared, so the window size never causes a colliding pair to be missed. Every pair is verified exactly
and counted in the first pass that compares it.

Vectors that share a direction or form a few clusters agree in many bits without being duplicates. The number
of leading bits is therefore tuned on the angles in a sample, so each vector is compared with about one window of
non-matches per pass, and the number of passes is derived from it. The sample affects only cost, never recall.

Vectors are wide and most have no match, so the passes run in two stages. The first compares compact sketches
within each window. The second sorts and compares full vectors, but only those whose sketch was close to a neighbour's.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from comeback.llm.arrays import to_contiguous_array, from_binary, to_binary
from comeback.llm.components import LINK_SCHEMA, LinkAccumulator, add_components
from comeback.llm.frames import (
    bounded_sample,
    compute_partition_count,
    checkpoint_and_cleanup,
)
from comeback.llm.sketches import (
    Sketcher,
    hamming_distances,
    separation_probability,
    normalize_vectors,
)
from comeback.operators.relational import broadcast_if_small, add_row_number

SIGNATURE_BITS = 62

# A bucket is a run of vectors with the same leading bits in a pass. For sketch comparison, whole buckets are hashed into
# partitions of about 2 ** STRETCH_BITS half windows. Buckets larger than MAX_RUN go straight to exact comparison.
STRETCH_BITS = 6
MAX_RUN = 8192

# The fraction of the false negative budget allocated to sketches. The rest is allocated to the passes.
SKETCH_RISK = 0.01

ANGLE_BINS = 1000


@dataclass(frozen=True)
class Passes:
    """The number of sort passes, and how many matching leading signature bits guarantee that a pair is compared."""

    count: int
    leading_bits: int
    seed: int

    @classmethod
    def for_recall(
        cls,
        n_vectors: int,
        threshold: float,
        window: int,
        recall: float,
        seed: int,
        samples: Sequence[np.ndarray] = (),
    ) -> "Passes":
        """Choose the pass count and leading bits that reach ``recall`` at the threshold with the fewest comparisons.

        ``samples`` are matrices of unit vectors. If empty, the vectors are assumed to be uniformly distributed.
        """
        pair_fractions, agreement_rates = _non_match_agreement_histogram(
            samples, threshold
        )

        def build_passes(bits: int) -> "Passes":
            collision_prob = (1 - separation_probability(threshold)) ** bits
            return cls(
                (
                    1
                    if collision_prob == 1
                    else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
                ),
                bits,
                seed,
            )

        def estimate_comparisons(passes: "Passes") -> float:
            bucket_size = (
                n_vectors * pair_fractions @ agreement_rates**passes.leading_bits
            )
            return passes.count * (window + max(window, bucket_size))

        min_bits = math.ceil(math.log2(max(2 * n_vectors / window, 1)))
        return min(
            map(build_passes, range(min_bits, SIGNATURE_BITS + 1)),
            key=estimate_comparisons,
        )

    def signatures(self, vectors: np.ndarray, pass_index: int) -> np.ndarray:
        """Return each vector's signature for one pass, packing one sign bit per hyperplane into an integer."""
        planes = np.random.default_rng([self.seed, pass_index]).standard_normal(
            (vectors.shape[1], SIGNATURE_BITS)
        )
        return (vectors @ planes > 0) @ (1 << np.arange(SIGNATURE_BITS))


def cluster_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    window: int = 256,
    recall: float = 0.999,
    seed: int = 0,
    max_sample: int = 1000,
) -> DataFrame:
    """Cluster vectors whose cosine similarity, computed in double precision, is at least ``threshold``.

    Pairs below the threshold are never linked. A pair exactly at it is found with probability at least ``recall``,
    more similar pairs with higher probability, and identical vectors always. An ``embedding`` that is null, empty
    or zero, or has a null or non-finite element, is never linked. Neither are pairs with different dimensions.
    Passes and sketches are fitted on at most ``max_sample`` vectors and then applied to the full dataset.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id``
    (minimum id in the component) and ``kept`` (whether the row has that id). Repeated rows count as duplicates. Rows
    with a null id are clustered but never kept. Other columns are ignored, and empty input gives an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "threshold must lie in (0, 1], recall in (0, 1), and window above 0"
        )
    digest = arrow_udf(_digests, "binary")("embedding")
    hashed = checkpoint_and_cleanup(
        embeddings.select("vec_id", "embedding", digest.alias("digest"))
    )
    vectors = hashed.filter(col("digest").isNotNull()).groupBy("digest")
    vectors = checkpoint_and_cleanup(
        vectors.agg(
            any_value("embedding").alias("embedding"), F.count("*").alias("copies")
        )
    )
    n_vectors = vectors.count()
    samples = _sample_unit_vectors(vectors, max_sample)
    sketch_miss_rate = SKETCH_RISK * (1 - recall)
    passes = Passes.for_recall(
        n_vectors, threshold, window, recall + sketch_miss_rate, seed, samples
    )
    sketcher = Sketcher.fit(samples, threshold, sketch_miss_rate, seed)
    candidates = checkpoint_and_cleanup(
        _find_candidates(vectors, n_vectors, passes, window, sketcher)
    )
    n_candidates = candidates.count()
    vectors = checkpoint_and_cleanup(
        vectors.join(
            broadcast_if_small(candidates, n_candidates), "digest", "left_semi"
        )
    )
    tiles = _replicate_to_tiles(
        vectors.join(_places(vectors, n_candidates, passes, window), "digest")
    )
    links = tiles.groupBy("pass", "lower", "upper").applyInArrow(
        lambda tile: _link_tile_vectors(tile, threshold), LINK_SCHEMA
    )
    clusters = add_components(hashed.drop("embedding"), links, "vec_id")
    return clusters.withColumn(
        "kept", coalesce(col("vec_id") == col("component_id"), lit(False))
    )


def _iter_scaled_matrices(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and matrix of the finite, nonzero vectors of each dimension.

    Each vector is scaled by a power of two, which preserves cosine similarity and keeps its squared norm in range.
    """
    lengths = embeddings.value_lengths().fill_null(0).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        matrix = (
            embeddings.take(rows)
            .flatten()
            .cast(pa.float64())
            .to_numpy(zero_copy_only=False)
            .reshape(-1, length)
        )
        is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        _, exponents = np.frexp(np.abs(matrix[is_valid]).max(axis=1, keepdims=True))
        yield rows[is_valid], np.ldexp(matrix[is_valid], -exponents)


def _digests(embeddings: pa.Array) -> pa.Array:
    digests = np.full(len(embeddings), None)
    for rows, matrix in _iter_scaled_matrices(embeddings):
        for row, vector in zip(rows, matrix, strict=True):
            digests[row] = xxhash.xxh3_128_digest(vector)
    return pa.array(digests, pa.binary())


def _sample_unit_vectors(vectors: DataFrame, max_sample: int) -> list[np.ndarray]:
    """Sample up to ``max_sample`` distinct vectors and return one matrix of unit vectors per dimension."""
    sample = bounded_sample(
        vectors.select(col("digest").alias("doc_id"), "embedding"), max_sample
    ).toArrow()
    return [
        normalize_vectors(matrix)
        for _, matrix in _iter_scaled_matrices(to_contiguous_array(sample["embedding"]))
    ]


def _non_match_agreement_histogram(
    samples: Sequence[np.ndarray], threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Bin the pairs below the threshold, returning each bin's fraction of all pairs and per-bit agreement rate."""
    counts = np.zeros(ANGLE_BINS)
    bin_edges = np.linspace(0, 1, ANGLE_BINS + 1)
    for unit_vectors in samples:
        cosines = (unit_vectors @ unit_vectors.T)[np.triu_indices(len(unit_vectors), 1)]
        counts += np.histogram(
            1 - np.arccos(cosines[cosines < threshold].clip(min=-1)) / np.pi, bin_edges
        )[0]
    return (
        counts / max(math.comb(sum(map(len, samples)), 2), 1),
        (bin_edges[:-1] + bin_edges[1:]) / 2,
    )


def _compute_signatures(
    vectors: DataFrame, passes: Passes, sketcher: Sketcher | None = None
) -> DataFrame:
    """Compute ``signature`` and ``leading`` per digest and pass, plus ``sketch`` and ``radius`` if given a sketcher."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in _iter_scaled_matrices(batch["embedding"]):
                signatures = np.column_stack(
                    [
                        passes.signatures(matrix, pass_index)
                        for pass_index in range(passes.count)
                    ]
                )
                offsets = np.arange(len(rows) + 1, dtype=np.int32)
                columns = {
                    "digest": batch["digest"].take(rows),
                    "signatures": pa.ListArray.from_arrays(
                        passes.count * offsets, signatures.ravel()
                    ),
                }
                if sketcher:
                    sketches, radii = sketcher.sketch(matrix)
                    columns |= {
                        "sketch": to_binary(
                            sketches.ravel(), sketches.shape[1] * offsets
                        ),
                        "radius": radii,
                    }
                yield pa.record_batch(columns)

    schema = "digest BINARY, signatures ARRAY<LONG>" + (
        ", sketch BINARY, radius DOUBLE" if sketcher else ""
    )
    return (
        vectors.mapInArrow(hash_batches, schema)
        .select("*", posexplode("signatures").alias("pass", "signature"))
        .drop("signatures")
        .withColumn("pass", col("pass").cast("long"))
        .withColumn(
            "leading", shiftright("signature", SIGNATURE_BITS - passes.leading_bits)
        )
    )


def _find_candidates(
    vectors: DataFrame, n_vectors: int, passes: Passes, window: int, sketcher: Sketcher
) -> DataFrame:
    """Return candidate digests: those with a similar neighbouring sketch, or in a bucket too large to prefilter."""
    signatures = _compute_signatures(vectors, passes, sketcher)
    oversized_buckets = checkpoint_and_cleanup(
        signatures.groupBy("pass", "leading").count().filter(col("count") > MAX_RUN)
    )
    salt = pmod(xxhash64("digest"), ceil(col("count") / MAX_RUN)).alias("crowd_part")
    n_partitions = compute_partition_count(2 * n_vectors, window << STRETCH_BITS)
    partition_key = pmod(xxhash64("leading"), lit(n_partitions)).alias("stretch")
    partitioned = signatures.join(
        broadcast_if_small(oversized_buckets, oversized_buckets.count()),
        ["pass", "leading"],
        "left",
    ).select("pass", partition_key, salt, "signature", "digest", "sketch", "radius")

    def select_candidates(rows: pa.Table) -> pa.Table:
        is_oversized = rows["crowd_part"][0].is_valid
        return (
            rows
            if is_oversized
            else _filter_by_sketch_distance(rows, passes, window, sketcher)
        ).select(["digest"])

    return (
        partitioned.groupBy("pass", "stretch", "crowd_part")
        .applyInArrow(select_candidates, "digest BINARY")
        .distinct()
    )


def _filter_by_sketch_distance(
    partition: pa.Table, passes: Passes, window: int, sketcher: Sketcher
) -> pa.Table:
    """Keep rows whose sketch is close to another in the same block, an adjacent block or the same bucket."""
    partition = partition.sort_by([("signature", "ascending"), ("digest", "ascending")])
    sketches = from_binary(partition["sketch"], np.uint64)[0].reshape(
        partition.num_rows, -1
    )
    radii = partition["radius"].to_numpy()
    prefixes = partition["signature"].to_numpy() >> (
        SIGNATURE_BITS - passes.leading_bits
    )
    is_candidate = np.zeros(partition.num_rows, bool)
    for start in range(0, partition.num_rows, window):
        lookback_start = max(
            min(start - window, np.searchsorted(prefixes, prefixes[start])), 0
        )
        stop = start + window
        distances = hamming_distances(
            sketches[start:stop], sketches[lookback_start:stop]
        )
        is_close = sketcher.may_be_close(
            distances, radii[start:stop], radii[lookback_start:stop]
        )
        np.fill_diagonal(is_close[:, start - lookback_start :], False)
        is_candidate[start:stop] |= is_close.any(axis=1)
        is_candidate[lookback_start:stop] |= is_close.any(axis=0)
    return partition.filter(is_candidate)


def _places(
    vectors: DataFrame, n_vectors: int, passes: Passes, window: int
) -> DataFrame:
    """Return each digest's leading bits, block, and first and last block to compare against, for every pass."""
    signatures = checkpoint_and_cleanup(
        _compute_signatures(vectors, passes).drop("sketch")
    )
    ranked = add_row_number(signatures, ["pass", "signature", "digest"], "rank").select(
        "digest",
        "pass",
        "leading",
        floor((col("rank") - col("pass") * n_vectors) / window)
        .cast("int")
        .alias("block"),
    )
    bucket_bounds = checkpoint_and_cleanup(
        ranked.groupBy("pass", "leading").agg(
            F.min("block").alias("first"), F.max("block").alias("last")
        )
    )
    block_assignment = struct(
        "pass",
        "leading",
        "block",
        greatest(least("first", col("block") - 1), lit(0)).alias("first"),
        greatest("last", col("block") + 1).alias("last"),
    )
    by_vector = ranked.join(bucket_bounds, ["pass", "leading"]).groupBy("digest")
    return by_vector.agg(sort_array(collect_list(block_assignment)).alias("places"))


def _replicate_to_tiles(assigned_vectors: DataFrame) -> DataFrame:
    """Replicate each vector to every tile (a pair of ``lower`` and ``upper`` blocks) in which it is compared."""
    vector_columns = ["digest", "embedding", "copies", "blocks", "leadings"]
    per_pass_columns = {
        "blocks": col("places.block"),
        "leadings": col("places.leading"),
    }
    return (
        assigned_vectors.withColumns(per_pass_columns)
        .select(*vector_columns, inline("places"))
        .withColumn(
            "other", explode(array_remove(sequence("first", "last"), col("block")))
        )
        .select(
            *vector_columns,
            "pass",
            least("block", "other").alias("lower"),
            greatest("block", "other").alias("upper")
        )
    )


def _link_tile_vectors(tile: pa.Table, threshold: float) -> pa.Table:
    """Link matches between the lower and upper blocks, and also within the lower block if the two are adjacent."""
    pass_index, lower, upper = (
        tile[name][0].as_py() for name in ("pass", "lower", "upper")
    )
    blocks, prefixes = (
        to_contiguous_array(tile[name])
        .flatten()
        .to_numpy()
        .reshape(tile.num_rows, -1)[:, : pass_index + 1]
        for name in ("blocks", "leadings")
    )
    links = LinkAccumulator(tile)
    for rows, matrix in _iter_scaled_matrices(to_contiguous_array(tile["embedding"])):
        is_lower = blocks[rows, pass_index] == lower
        norms = np.linalg.norm(matrix, axis=1)
        is_match = (
            matrix[is_lower] @ matrix.T / np.outer(norms[is_lower], norms) >= threshold
        )
        is_match[:, is_lower] &= np.tri(is_lower.sum(), k=-1, dtype=bool) & (
            upper == lower + 1
        )
        for i in np.flatnonzero(is_match.any(axis=1)):
            row = rows[is_lower][i]
            matched_rows = rows[is_match[i]]
            compared_in_pass = (abs(blocks[matched_rows] - blocks[row]) <= 1) | (
                prefixes[matched_rows] == prefixes[row]
            )
            links.add(
                row,
                matched_rows[
                    compared_in_pass[:, -1] & ~compared_in_pass[:, :-1].any(axis=1)
                ],
            )
    return links.table()
