"""Hard negative mining for contrastive training: rows with a different label that score nearly as high as a positive.

Vectors are quantized to integers, so scores and rankings are exact. Anchors and candidates are hash-partitioned
into blocks by id, regardless of label skew or duplicate vectors. Each pair of blocks forms a bounded-size tile,
which computes scores with Kronecker-packed products and emits only each anchor's top-k rows.
The first pass finds the positives. Their scores define the bands in which the second pass searches for negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from comeback.functions.columns import null_to_zero
from comeback.llm.arrays import lengths_to_offsets
from comeback.llm.frames import compute_partition_count, checkpoint_and_cleanup
from comeback.llm.kronecker import LONG, PackedCandidates, norm_upper_bound
from comeback.operators.relational import top_n_per_key, deduplicate_by_key

# Block sizes, in vector components. A fixed per-vector overhead bounds the number of short vectors in a block.
CANDIDATE_BLOCK = 2 << 20
ANCHOR_BLOCK = 1 << 20
VECTOR_OVERHEAD = 8

# Inner products cost far more than shuffling vectors, so even a small table is split into this many blocks.
MIN_CANDIDATE_BLOCKS = 32

TILE = ["anchor_block", "candidate_block"]
FINDS = (
    "anchor_id LONG, positive_id LONG, positive_score LONG, found_id LONG, score LONG"
)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    percent_band: tuple[int, int] = (80, 100),
    scale: int = 256,
) -> DataFrame:
    """Build training triplets for the rows matching ``is_anchor``, searching each against all rows.

    Each component x is quantized to ``floor(scale * x)``, and a row's score is its inner product with the anchor.
    Rows are ranked by descending score, with ties broken by ``vec_id``. An anchor's positives are the top
    ``n_positives`` other rows with the same ``label``. A positive's negatives are the top ``n_negatives`` rows with a
    different label that score within ``percent_band`` of the positive's score, so a positive scoring below 0 has none.

    Rows with a null id, label or ``embedding``, or a null or non-finite component, are dropped. Rows are deduplicated
    by id, keeping the smallest by label and vector. Only vectors of equal length are compared, and scores are
    clamped to the range of a long. Other columns are ignored. The result is empty if the input is empty or has
    no anchors.

    Returns ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    min_percent, max_percent = percent_band
    if (
        min(n_positives, n_negatives, scale) < 1
        or not 0 <= min_percent < max_percent <= 100
    ):
        raise ValueError(
            "Counts and scale must be at least 1, and the band must rise within 0 to 100 percent"
        )
    valid_rows = checkpoint_and_cleanup(
        _filter_valid_rows(embeddings, is_anchor, scale)
    )
    row_size = size("embedding") + VECTOR_OVERHEAD
    total_size, anchor_size = valid_rows.agg(
        null_to_zero(F.sum(row_size)),
        null_to_zero(F.sum(when(col("is_anchor"), row_size))),
    ).first()
    n_blocks = compute_partition_count(anchor_size, ANCHOR_BLOCK), max(
        compute_partition_count(total_size, CANDIDATE_BLOCK), MIN_CANDIDATE_BLOCKS
    )
    anchors = valid_rows.filter("is_anchor").drop("is_anchor")
    candidates = valid_rows.drop("is_anchor")

    unbounded_anchors = anchors.withColumn(
        "bands",
        array(_build_score_band(lit(None), lit(None), lit(LONG.min), lit(LONG.max))),
    )
    positives = _search_top_k(
        unbounded_anchors, candidates, n_blocks, n_positives, scale, same_label=True
    )
    decimal_score = col("score").cast("decimal(19, 0)")
    band = _build_score_band(
        col("found_id"),
        col("score"),
        ceil(decimal_score * min_percent / 100),
        floor(decimal_score * max_percent / 100),
    )
    positives_by_anchor = positives.filter(col("score") >= 0).groupBy(
        col("anchor_id").alias("vec_id")
    )
    banded_anchors = anchors.join(
        checkpoint_and_cleanup(
            positives_by_anchor.agg(collect_list(band).alias("bands"))
        ),
        "vec_id",
    )
    negatives = _search_top_k(
        banded_anchors, candidates, n_blocks, n_negatives, scale, same_label=False
    )
    return negatives.withColumnsRenamed(
        {"place": "rank", "found_id": "negative_id", "score": "negative_score"}
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _filter_valid_rows(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    is_finite = forall(
        "embedding",
        lambda component: F.abs(component.cast("double") * scale) < float("inf"),
    )
    rows = embeddings.select(
        col("vec_id").cast("long"), "label", "embedding", is_anchor.alias("is_anchor")
    )
    return deduplicate_by_key(
        rows.dropna(subset=["vec_id", "label"]).filter(is_finite),
        ["vec_id"],
        ["label", "embedding"],
    )


def _build_score_band(
    positive_id: Column, positive_score: Column, low: Column, high: Column
) -> Column:
    """Build a struct holding an inclusive score range and the positive it was derived from."""
    return struct(positive_id, positive_score, low, high).cast(
        "STRUCT<positive_id LONG, positive_score LONG, low LONG, high LONG>"
    )


def _search_top_k(
    anchors: DataFrame,
    candidates: DataFrame,
    n_blocks: tuple[int, int],
    k: int,
    scale: int,
    same_label: bool,
) -> DataFrame:
    """Return the top ``k`` candidates within each of an anchor's ``bands``, with their rank in ``place``."""

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        n_own_blocks: int,
        other_block_col: str,
        n_other_blocks: int,
    ) -> GroupedData:
        blocks = df.withColumn(
            block_col, pmod(xxhash64("vec_id"), lit(n_own_blocks)).cast("int")
        )
        replicated = blocks.withColumn(
            other_block_col, explode(sequence(lit(0), lit(n_other_blocks - 1)))
        )
        # Both sides derive from the same table, so re-alias the columns to avoid ambiguous references.
        return replicated.select(
            *(col(name).alias(name) for name in replicated.columns)
        ).groupBy(TILE)

    def search_tile(tile_anchors: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _top_k_in_tile(
            tile_anchors, tile_candidates.sort_by("vec_id"), k, scale, same_label
        )

    left = group_by_tile(
        anchors, "anchor_block", n_blocks[0], "candidate_block", n_blocks[1]
    )
    right = group_by_tile(
        candidates, "candidate_block", n_blocks[1], "anchor_block", n_blocks[0]
    )
    matches = left.cogroup(right).applyInArrow(search_tile, FINDS)
    return top_n_per_key(
        matches, ["anchor_id", "positive_id"], [desc("score"), "found_id"], k
    )


def _top_k_in_tile(
    anchors: pa.Table, candidates: pa.Table, k: int, scale: int, same_label: bool
) -> pa.Table:
    """Return one tile's top ``k`` matches per band, in the ``FINDS`` schema. Candidates must be sorted by id."""
    candidate_ids = candidates["vec_id"].to_numpy()
    anchor_ids = anchors["vec_id"].to_numpy()
    candidate_labels, anchor_labels = _encode_labels(candidates, anchors)
    bands = anchors["bands"].to_pylist()
    band_offsets = lengths_to_offsets(pc.list_value_length(anchors["bands"]).to_numpy())
    matches = []
    for anchor_row, candidate_rows, scores in _score_tile(
        anchors, candidates, scale, same_label
    ):
        eligible = (
            candidate_ids[candidate_rows] != anchor_ids[anchor_row]
            if same_label
            else candidate_labels[candidate_rows] != anchor_labels[anchor_row]
        )
        eligible &= scores >= min(band["low"] for band in bands[anchor_row])
        candidate_rows, scores = candidate_rows[eligible], scores[eligible]
        for band_index, band in enumerate(
            bands[anchor_row], start=band_offsets[anchor_row]
        ):
            in_band = np.flatnonzero((scores >= band["low"]) & (scores <= band["high"]))
            matches += [
                (anchor_row, band_index, candidate_rows[i], scores[i])
                for i in in_band[_top_k_indices(scores[in_band], k)]
            ]
    anchor_rows, band_indices, matched_rows, scores = (
        np.array(matches, np.int64).reshape(-1, 4).T
    )
    matched_bands = pc.list_flatten(anchors["bands"]).take(band_indices)
    positives = {
        name: pc.struct_field(matched_bands, name)
        for name in ("positive_id", "positive_score")
    }
    return pa.table(
        {
            "anchor_id": anchor_ids[anchor_rows],
            **positives,
            "found_id": candidate_ids[matched_rows],
            "score": scores,
        }
    )


def _encode_labels(candidates: pa.Table, anchors: pa.Table) -> list[np.ndarray]:
    """Encode candidate and anchor labels as integers, using -1 for anchor labels that no candidate has."""
    unique_labels = candidates["label"].unique()
    return [
        pc.index_in(table["label"], unique_labels).fill_null(-1).to_numpy()
        for table in (candidates, anchors)
    ]


def _score_tile(
    anchors: pa.Table, candidates: pa.Table, scale: int, same_label: bool
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each anchor's row index, the row indices of its comparable candidates, and their scores."""
    candidate_keys, anchor_keys = (
        np.column_stack(
            [pc.list_value_length(table["embedding"]).to_numpy(), labels * same_label]
        )
        for table, labels in zip(
            (candidates, anchors), _encode_labels(candidates, anchors), strict=True
        )
    )
    for group_key in np.unique(anchor_keys, axis=0):
        candidate_rows, anchor_rows = (
            np.flatnonzero((keys == group_key).all(axis=1))
            for keys in (candidate_keys, anchor_keys)
        )
        if len(candidate_rows):
            vectors = _quantize_embeddings(anchors, anchor_rows, scale)
            packed = PackedCandidates(
                _quantize_embeddings(candidates, candidate_rows, scale),
                norm_upper_bound(vectors),
            )
            for anchor_row, vector in zip(anchor_rows, vectors, strict=True):
                yield anchor_row, candidate_rows, packed.scores(vector)


def _quantize_embeddings(table: pa.Table, rows: np.ndarray, scale: int) -> np.ndarray:
    components = (
        pc.list_flatten(table["embedding"].take(rows)).cast(pa.float64()).to_numpy()
    )
    return np.floor(scale * components).reshape(len(rows), len(components) // len(rows))


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, unordered. Ties go to the lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    above_kth = np.flatnonzero(scores > kth_score)
    return np.concatenate(
        [above_kth, np.flatnonzero(scores == kth_score)[: k - len(above_kth)]]
    )
