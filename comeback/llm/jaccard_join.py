"""Exact Jaccard self-join on word shingles, using T-occurrence search over a sharded inverted index.

1. Compute each shingle's document frequency. Documents with too many unique shingles cannot meet the
   threshold with any other and are pruned. Identical sets are searched only once.
2. Sort the remaining sets so that similar ones tend to be adjacent, and partition them into shards.
3. Route each set as a query to every shard in which an earlier set shares one of its prefix (rarest) shingles.
   The prefix filter guarantees that no other shard contains a match.
4. Run each shard's queries with DivideSkip. Hot shards are replicated and their queries split across the replicas.

In a large cluster of near-duplicates, step 3 would route every set to every shard. Each such set therefore first
searches only the shard where its prefix shingles are most frequent, which connects most of the cluster. Step 3 then
skips redundant pairs: all within a cluster if only components are needed, or those within its core if links are counted.
The core consists of the sets so close to the cluster's majority shingles that every pair is guaranteed to be linked.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    array_min,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    xxhash64,
)

from comeback.functions.columns import nulls_last_sort_fields
from comeback.llm.arrays import (
    Words,
    to_contiguous_array,
    hash_ngrams,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from comeback.llm.census import FrequencyLookup, map_with_frequencies
from comeback.llm.components import (
    LINK_SCHEMA,
    LinkAccumulator,
    add_components,
    connected_components,
)
from comeback.llm.frames import (
    add_offsets,
    look_up,
    row_hash,
    checkpoint_and_cleanup,
    checkpoint_for_join,
    store,
    text_hash,
)
from comeback.llm.inverted_index import InvertedIndex

# Shingles per shard, and per task's batch of queries. A fixed per-set overhead
# also bounds the number of very small sets.
SHARD_SHINGLES = 250_000
SET_OVERHEAD = 100

# A prefix shingle that appears in at least this many shards indicates a large near-duplicate cluster.
CROWD_SHARDS = 3

# Low bits of a packed long reserved for the shard or cluster id. The high bits determine the sort order.
SHARD_BITS = 40
CROWD_BITS = 56

SET_SCHEMA = "doc_id LONG, text_hash LONG, n_shingles LONG, digest BINARY, shingles ARRAY<LONG>, n_rarest INT"


def cluster_documents_with_link_counts(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is ASCII-lowercased and split on ASCII whitespace. Shingles are compared by their 64-bit hashes.
    A text with fewer than ``shingle_words`` words forms a single shingle; a null or blank text has no
    shingles and no links. Long texts are not truncated.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``n_links`` (the number of other rows linked directly)
    and ``component_id`` (the minimum id in the connected component). Duplicate rows count as separate documents.
    Null ids are clustered but never used as a component id. Other columns are ignored, and empty input gives an
    empty result.
    """
    sets, links = _find_links(documents, shingle_words, threshold, count_links=True)
    return add_components(
        sets.select("doc_id", "n_shingles", "digest"), links, "doc_id"
    )


def cluster_documents(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Cluster documents like :func:`cluster_documents_with_link_counts`, but without ``n_links``.

    The cost stays linear even for a large, loosely connected cluster of near-duplicates.
    """
    sets, links = _find_links(documents, shingle_words, threshold, count_links=False)
    return add_components(
        sets.select("doc_id", "n_shingles", "digest"), links, "doc_id"
    ).drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) from each near-duplicate cluster, with all its columns.

    Documents are identified by id and text, so dissimilar texts are all kept even with duplicate or null ids.
    Duplicate rows are kept at most once, and ties are broken by a hash, so the result is deterministic.
    See :func:`cluster_documents_with_link_counts`.
    """
    sets, links = _find_links(documents, shingle_words, threshold, count_links=False)
    document_key = struct(*nulls_last_sort_fields("doc_id"), "text_hash").alias(
        "document"
    )
    clusters = add_components(sets.select(document_key, "digest"), links, "document")
    representatives = (
        clusters.filter(col("document") == col("component_id"))
        .select("document")
        .distinct()
    )
    rows = documents.select(
        *_document_key_columns(),
        struct("*").alias("row"),
        row_hash(documents).alias("tie"),
    )
    deduplicated = rows.groupBy(document_key).agg(max_by("row", "tie").alias("row"))
    return deduplicated.join(representatives, "document", "left_semi").select("row.*")


def _document_key_columns() -> list[Column]:
    return [col("doc_id").cast("long"), text_hash()]


def _find_links(
    documents: DataFrame, shingle_words: int, threshold: float, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle set (``SET_SCHEMA``) and the links between distinct sets."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and not above 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    sets = checkpoint_and_cleanup(
        map_with_frequencies(
            documents.select(*_document_key_columns(), "text"),
            lambda block: _build_shingle_sets(block["text"], shingle_words)[0],
            partial(
                _build_searchable_sets,
                shingle_words=shingle_words,
                threshold=exact_threshold,
            ),
            SET_SCHEMA,
        )
    )
    return sets, _link_sets(
        _assign_shards(sets.filter(col("digest").isNotNull())),
        exact_threshold,
        count_links,
    )


def _link_sets(sharded: DataFrame, threshold: Fraction, count_links: bool) -> DataFrame:
    """Return ``LINK_SCHEMA`` rows that connect all similar sets. Their counts are only valid with ``count_links``.

    A set only searches lower-ranked sets, so sets whose pairs can be skipped share a rank. These rank before all
    others, larger clusters first, so that a few non-members query a cluster instead of all its members querying them.
    """
    members = _find_cluster_members(sharded, threshold)
    known_links = (
        _link_cluster_cores(sharded, members, threshold)
        if count_links
        else members.withColumn("n_links", lit(1))
    )
    cluster_ranks = known_links.join(_rank_clusters(known_links), "root").select(
        "digest", "rank"
    )
    prefixes = sharded.withColumn("shingles", F.slice("shingles", 1, col("n_rarest")))
    ranked = checkpoint_and_cleanup(
        prefixes.join(cluster_ranks, "digest", "left").withColumn(
            "rank", coalesce("rank", "place")
        )
    )
    return _search_shards(
        sharded, _cells(ranked, _route_to_shards(ranked, threshold)), threshold
    ).unionByName(known_links)


def _rank_clusters(members: DataFrame) -> DataFrame:
    """Assign each ``root`` a unique negative ``rank``. A cluster at least twice the size of another ranks lower."""
    magnitude = shiftleft(floor(log2("count")), CROWD_BITS)
    rank = -1 - magnitude - monotonically_increasing_id()
    return checkpoint_for_join(
        members.groupBy("root").count().select("root", rank.alias("rank"))
    )


def _link_cluster_cores(
    sharded: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``LINK_SCHEMA`` rows for the links within each cluster's core.

    Let P be the shingles present in a majority of the cluster's sets. Two sets missing m and m' of them, with e and e'
    extra shingles, have an intersection of at least |P| - m - m' and a union of at most |P| + e + e'. A set belongs
    to the core if it uses at most half of the slack that the threshold allows.
    """
    sets = checkpoint_and_cleanup(sharded.join(members, "digest"))
    cluster_sizes = checkpoint_for_join(
        members.groupBy("root").agg(count("*").alias("n_rows"))
    )
    shingle_counts = (
        sets.select("root", explode("shingles").alias("shingle"))
        .groupBy("root", "shingle")
        .count()
    )
    majority = shingle_counts.join(cluster_sizes, "root").filter(
        2 * col("count") > col("n_rows")
    )
    # The collected list is bounded: |P| is less than twice the cluster's mean set size.
    common_shingles = majority.groupBy("root", "n_rows").agg(
        collect_list("shingle").alias("common")
    )
    joined = look_up(
        sets, common_shingles, "root", spread_by=col("place"), narrow=False
    )
    n_common, overlap = (
        array_size(column).cast("long")
        for column in ("common", array_intersect("shingles", "common"))
    )
    used_slack = threshold.denominator * (n_common - overlap) + threshold.numerator * (
        col("n_shingles") - overlap
    )
    slack = (threshold.denominator - threshold.numerator) * n_common
    cores = checkpoint_and_cleanup(
        joined.filter(2 * used_slack <= slack).select("digest", "root", "copies")
    )
    totals = checkpoint_for_join(
        cores.groupBy("root").agg(F.sum("copies").alias("total"))
    )
    return cores.join(totals, "root").select(
        "digest", "root", (col("total") - col("copies")).alias("n_links")
    )


def _find_cluster_members(sharded: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``digest`` and ``root`` of large-cluster members, found by searching one full shard per set."""
    unranked = sharded.withColumn("rank", lit(0))
    prefixes = _explode_prefix_shingles(unranked)
    counts_by_shingle = prefixes.groupBy("shingle", "shard").count().groupBy("shingle")
    # Pack count and shard into a long to get a hash aggregate; max over a struct would force a sort aggregate.
    packed_count_shard = shiftleft("count", SHARD_BITS) + col("shard")
    shingle_stats = counts_by_shingle.agg(
        F.max(packed_count_shard).alias("richest"), count("*").alias("n_shards")
    )
    hot_prefixes = prefixes.join(
        checkpoint_and_cleanup(shingle_stats.filter(col("n_shards") >= CROWD_SHARDS)),
        "shingle",
    )
    best_shard = F.max("richest") % (1 << SHARD_BITS)
    routes = hot_prefixes.groupBy("place", "load").agg(
        best_shard.alias("shard"), lit(1).alias("rank")
    )
    links = _search_shards(
        sharded, _cells(unranked, checkpoint_and_cleanup(routes)), threshold
    )
    components = connected_components(links.select("digest", "root"))
    return store(
        components.select(
            explode(array("node", "root")).alias("digest"), "root"
        ).distinct()
    )


def _build_shingle_sets(
    texts: pa.ChunkedArray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a ragged array."""
    words = Words.split(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(word_hashes, n)

    def get_distinct_shingles(start: int, stop: int) -> np.ndarray:
        if stop - start < n:
            return np.array(
                (
                    [xxhash.xxh3_64_intdigest(word_hashes[start:stop])]
                    if stop > start
                    else []
                ),
                np.uint64,
            )
        sorted_hashes = np.sort(ngram_hashes[start : stop - n + 1])
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    sets = [
        get_distinct_shingles(start, stop)
        for start, stop in pairwise(words.offsets.tolist())
    ]
    return np.concatenate(sets), lengths_to_offsets(
        [len(shingle_set) for shingle_set in sets]
    )


def _build_searchable_sets(
    block: pa.Table,
    frequencies: FrequencyLookup,
    shingle_words: int,
    threshold: Fraction,
) -> pa.Table:
    """Return each set's size and, if it could match another set, its digest and shared shingles, rarest first."""
    shingles, offsets = _build_shingle_sets(block["text"], shingle_words)
    sizes = np.diff(offsets)
    rows = offsets_to_row_indices(offsets)
    doc_freqs = frequencies(shingles)
    n_shared = np.bincount(rows[doc_freqs > 1], minlength=len(sizes))
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    searchable = (sizes > 0) & (n_shared >= min_overlaps)
    shared_indices = np.flatnonzero((doc_freqs > 1) & searchable[rows])
    shared_indices = shared_indices[
        np.argsort(
            rows[shared_indices] << 32 | doc_freqs[shared_indices], kind="stable"
        )
    ]
    digests = [
        xxhash.xxh3_128_digest(shingles[start:stop]) if is_searchable else None
        for (start, stop), is_searchable in zip(
            pairwise(offsets), searchable, strict=True
        )
    ]
    shared_offsets = pa.array(lengths_to_offsets(n_shared * searchable), pa.int32())
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shingles": pa.ListArray.from_arrays(
                shared_offsets, shingles[shared_indices].view(np.int64)
            ),
            "n_rarest": (n_shared - min_overlaps + 1).astype(np.int32),
        }
    )


def _assign_shards(sets: DataFrame) -> DataFrame:
    """Deduplicate the sets, sort them by minimum hash, and assign each a unique offset (``place``) and a ``shard``."""
    set_columns = [
        any_value(name).alias(name) for name in ("n_shingles", "shingles", "n_rarest")
    ]
    distinct_sets = sets.groupBy("digest").agg(count("*").alias("copies"), *set_columns)
    distinct_sets = checkpoint_and_cleanup(
        distinct_sets.withColumn("load", F.size("shingles") + SET_OVERHEAD)
    )
    with_offsets = add_offsets(
        distinct_sets, [array_min("shingles"), "digest"], "load", "place"
    )
    return checkpoint_and_cleanup(
        with_offsets.withColumn("shard", floor(col("place") / SHARD_SHINGLES))
    )


def _explode_prefix_shingles(ranked: DataFrame) -> DataFrame:
    """Return one row per ``shingle`` in each set's prefix. Matching sets always share a prefix shingle."""
    prefix_shingle = explode(F.slice("shingles", 1, col("n_rarest"))).alias("shingle")
    return ranked.select("place", "rank", "load", "shard", "n_shingles", prefix_shingle)


def _route_to_shards(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Route each set to the shards that may contain a match of lower ``rank``, using prefix and length filters."""
    prefixes = _explode_prefix_shingles(ranked)
    # A shingle's lowest-ranked sets have no candidates, so drop them before the join fans them out to every shard.
    rank_ranges = prefixes.groupBy("shingle").agg(
        F.min("rank").alias("lowest"), F.max("rank").alias("highest")
    )
    shared_prefixes = prefixes.join(
        checkpoint_and_cleanup(rank_ranges.filter(col("lowest") < col("highest"))),
        "shingle",
    )
    shard_stats = shared_prefixes.groupBy("shingle", "shard").agg(
        F.min("rank").alias("earliest"),
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
    )
    size = col("n_shingles")
    routes = (
        shared_prefixes.filter(col("lowest") < col("rank"))
        .drop("shard")
        .join(shard_stats, "shingle")
        .filter(col("earliest") < col("rank"))
        .filter(col("largest") * threshold.denominator >= size * threshold.numerator)
        .filter(size * threshold.denominator >= col("smallest") * threshold.numerator)
    )
    return checkpoint_and_cleanup(
        routes.select("shard", "place", "rank", "load").distinct()
    )


def _cells(ranked: DataFrame, routes: DataFrame) -> DataFrame:
    """Assign sets to tasks: hash-partition each shard's queries and replicate its indexed sets to every ``part``."""
    part_counts = checkpoint_for_join(
        routes.groupBy("shard").agg(
            ceil(F.sum("load") / SHARD_SHINGLES).alias("n_parts")
        )
    )
    query_part = pmod(xxhash64("place"), "n_parts").alias("part")
    all_parts = explode(sequence(lit(0), col("n_parts") - 1)).alias("part")
    queries = routes.join(part_counts, "shard").select(
        "shard", "place", "rank", query_part, lit(True).alias("is_query")
    )
    indexed = ranked.join(part_counts, "shard").select(
        "shard", "place", "rank", all_parts, lit(False).alias("is_query")
    )
    return queries.unionByName(indexed)


def _search_shards(
    sharded: DataFrame, assignments: DataFrame, threshold: Fraction
) -> DataFrame:
    assigned_sets = assignments.join(sharded.drop("shard"), "place")
    return assigned_sets.groupBy("shard", "part").applyInArrow(
        lambda group: _search_shard(group, threshold), LINK_SCHEMA
    )


def _search_shard(group: pa.Table, threshold: Fraction) -> pa.Table:
    """Link each query to its matches among the shard's lower-ranked sets."""
    group = group.sort_by(
        [(name, "ascending") for name in ("is_query", "rank", "place")]
    )
    n_indexed = group.num_rows - pc.sum(group["is_query"]).as_py()
    shingle_lists = to_contiguous_array(group["shingles"])
    shingles = shingle_lists.flatten().to_numpy()
    offsets = lengths_to_offsets(shingle_lists.value_lengths().to_numpy())
    sizes = group["n_shingles"].to_numpy()
    ranks = group["rank"].to_numpy()
    n_lower_ranked = np.searchsorted(ranks[:n_indexed], ranks)
    index = InvertedIndex(
        shingles[: offsets[n_indexed]], offsets[: n_indexed + 1], sizes[:n_indexed]
    )
    links = LinkAccumulator(group)
    for row in range(n_indexed, group.num_rows):
        query = shingles[offsets[row] : offsets[row + 1]]
        links.add(
            row, index.search(query, int(sizes[row]), threshold, n_lower_ranked[row])
        )
    return links.table()
