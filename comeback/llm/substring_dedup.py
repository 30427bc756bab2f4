"""Exact substring deduplication with prefix-partitioned suffix trees (based on Mansour et al., 2011).

1. Prune suffixes that would be leaves near the root, which most are: a window can only be a duplicate if
   every short n-gram in it is. The remaining spans are candidate *passages*. Identical passages are inserted
   into the tree once, and only if their windows can also occur elsewhere.
2. Partition suffixes by their first word. Skewed prefixes are split into longer ones until every group fits
   in memory. A prefix that is still too frequent at the full window length is itself a duplicate.
3. Build each group's subtree from the actual words. Internal nodes at least one window deep are the
   duplicates, and their leaves give the positions where they occur.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    flatten,
    inline,
    lit,
    md5,
    monotonically_increasing_id,
    sequence,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from comeback.llm.arrays import (
    Words,
    reduce_windows,
    hash_ngrams,
    offsets_to_row_indices,
    run_offsets,
    text_slices,
)
from comeback.llm.census import FrequencyLookup, map_with_frequencies
from comeback.llm.expressions import (
    select_words,
    merge_spans,
    span,
    total,
    with_struct_fields,
    split_words,
)
from comeback.llm.frames import (
    compute_total,
    compute_partition_count,
    checkpoint_and_cleanup,
    share,
)
from comeback.llm.suffix_tree import Suffix, internal_nodes

# Length of the seed n-grams used to prune windows.
SEED_WORDS = 10

# Average number of suffixes per group. A single prefix contributes at most a quarter of this.
GROUP_SUFFIXES = 80_000

# Maximum number of split prefixes per prefix length. They are broadcast to all tasks, at 8 bytes each.
# The bound holds because a prefix is split only if it has more than 1 / MAX_SPLIT_PREFIXES of all suffixes.
MAX_SPLIT_PREFIXES = 4_000_000

# Tree depth is capped at the window plus this many words, so longer duplicates are found as overlapping spans.
LOOKAHEAD = 7

# Sentinel id for passages known to be full duplicates. Their suffixes are matched against but yield no spans.
SETTLED = -1


def remove_duplicate_substrings(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, within and across documents, so exact copies and duplicate rows end up empty.
    Words are split on ASCII whitespace and compared exactly. Texts are never truncated; null or empty texts and
    those shorter than the window are unchanged. Ids may be null or duplicated, and the input may be empty.

    Returns every row with the remaining ``text``, the ``removed`` spans of word positions, and ``n_words``
    and ``n_removed`` as counted in the input. Existing columns of the same names are replaced.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    row_key = unhex(md5(concat_ws(" ", xxhash64("doc_id"), "text"))).alias("row_key")
    spans = _find_duplicate_spans(
        documents.filter(col("text").isNotNull()).select("doc_id", row_key, "text"),
        window,
    )
    joined = documents.select(row_key, struct("*").alias("row")).join(
        spans, "row_key", "left"
    )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() != "removed"
    ]
    annotated = joined.select(
        *passthrough_cols, coalesce("removed", array()).alias("removed")
    )

    removed_positions = flatten(
        transform(
            "removed", lambda dup_span: sequence(dup_span["start"], dup_span["end"] - 1)
        )
    )
    remaining_text = select_words(
        "text", lambda all_positions: array_except(all_positions, removed_positions)
    )
    result_fields = struct(
        when(size("removed") > 0, remaining_text).otherwise(col("text")).alias("text"),
        size(split_words("text")).cast("long").alias("n_words"),
        total(
            transform("removed", lambda dup_span: dup_span["end"] - dup_span["start"])
        ).alias("n_removed"),
    )
    return with_struct_fields(annotated, result_fields)


def _find_duplicate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the merged spans of duplicated words for each ``row_key`` that has any."""
    seed = min(SEED_WORDS, window)
    candidates = map_with_frequencies(
        texts,
        lambda block: _hash_seed_ngrams(Words.split(block["text"]), seed)[1],
        partial(_passages, seed=seed, window=window),
        "row_key BINARY, first_word INT, n_words INT, most_occurrences LONG, text STRING",
    )
    candidates = checkpoint_and_cleanup(
        candidates.withColumn("digest", unhex(sha2("text", 256)))
    )
    passage_aggs = [
        any_value(name).alias(name) for name in ("n_words", "most_occurrences", "text")
    ]
    passages = candidates.groupBy("digest").agg(
        *passage_aggs, count("*").alias("copies")
    )
    passages = passages.withColumns(
        {"passage": monotonically_increasing_id(), "is_copied": col("copies") > 1}
    )
    passages = checkpoint_and_cleanup(passages)

    duplicates = _find_suffix_tree_duplicates(
        passages.filter(col("most_occurrences") != col("copies")), window
    ).groupBy("passage")
    duplicates = duplicates.agg(
        merge_spans(collect_list(span(col("start"), col("end")))).alias("spans")
    )
    spans = when(col("is_copied"), array(span(lit(0), col("n_words")))).otherwise(
        col("spans")
    )
    passage_spans = passages.join(duplicates, "passage", "left").select(
        "digest", spans.alias("spans")
    )
    row_spans = candidates.join(passage_spans, "digest").select(
        "row_key", "first_word", inline("spans")
    )
    absolute_span = span(
        col("first_word") + col("start"), col("first_word") + col("end")
    )
    return checkpoint_and_cleanup(
        row_spans.groupBy("row_key").agg(
            merge_spans(collect_set(absolute_span)).alias("removed")
        )
    )


def _hash_seed_ngrams(words: Words, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of every n-gram of ``seed`` words."""
    starts = words.gram_starts(seed)
    return starts, hash_ngrams(words.hashes(), seed)[starts]


def _passages(
    block: pa.Table, frequencies: FrequencyLookup, seed: int, window: int
) -> pa.Table:
    """Find maximal passages of at least ``window`` words in which no n-gram of ``seed`` words is unique.

    A window cannot occur more often than its rarest n-gram, so ``most_occurrences`` is an upper bound on the
    frequency of any window in the passage.
    """
    words = Words.split(block["text"])
    starts, hashes = _hash_seed_ngrams(words, seed)
    counts = np.zeros(len(words.codes), np.int64)
    counts[starts] = frequencies(hashes)
    starts = np.flatnonzero(counts > 1)
    rows = np.searchsorted(words.offsets, starts, side="right") - 1
    runs = run_offsets(starts + rows - np.arange(len(starts)))
    run_starts = starts[runs[:-1]]
    run_stops = starts[runs[1:] - 1] + seed
    rows = rows[runs[:-1]]
    has_min_length = run_stops - run_starts >= window
    run_starts = run_starts[has_min_length]
    run_stops = run_stops[has_min_length]
    rows = rows[has_min_length]
    return pa.table(
        {
            "row_key": block["row_key"].take(rows),
            "first_word": (run_starts - words.offsets[rows]).astype(np.int32),
            "n_words": (run_stops - run_starts).astype(np.int32),
            "most_occurrences": np.maximum.reduceat(
                reduce_windows(counts, window - seed + 1, np.minimum), run_starts
            ),
            "text": words.joined(run_starts, run_stops),
        }
    )


@dataclass(frozen=True)
class PrefixPartitioner:
    """Partitions suffixes by variable-length prefix. ``split`` holds, per length, the hashes of prefixes to extend."""

    window: int
    split: tuple[np.ndarray, ...] = ()

    @property
    def lengths(self) -> list[int]:
        """The possible prefix lengths: powers of three below the window size, then the window size itself."""
        return [
            *(
                3**step
                for step in range(self.window.bit_length())
                if 3**step < self.window
            ),
            self.window,
        ]

    def assign(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start position, prefix hash and split count of every suffix of at least ``window`` words."""
        starts = words.gram_starts(self.window)
        hashes = words.hashes()
        prefixes = np.zeros(len(starts), np.int64)
        n_splits = np.zeros(len(starts), np.int64)
        for step, length in enumerate(self.lengths[: len(self.split) + 1]):
            unassigned = np.flatnonzero(n_splits == step)
            prefixes[unassigned] = hash_ngrams(hashes, length)[starts[unassigned]].view(
                np.int64
            )
            if step < len(self.split):
                n_splits[unassigned] += np.isin(prefixes[unassigned], self.split[step])
        return starts, prefixes, n_splits


def _find_suffix_tree_duplicates(passages: DataFrame, window: int) -> DataFrame:
    """Return spans (``passage``, ``start``, ``end``) covering all duplicate windows in passages with no exact copy."""
    spark = passages.sparkSession
    n_suffixes = compute_total(passages, col("n_words") - window + 1)
    skew_threshold = max(
        GROUP_SUFFIXES // 4, compute_partition_count(n_suffixes, MAX_SPLIT_PREFIXES)
    )
    passages = passages.select(
        "text",
        when(col("is_copied"), SETTLED).otherwise(col("passage")).alias("passage"),
    )

    partitioner = PrefixPartitioner(window)
    for _ in partitioner.lengths:
        counts = passages.mapInArrow(
            partial(_count_prefixes, share(spark, partitioner)), "prefix LONG, n LONG"
        )
        skewed_prefixes = (
            counts.groupBy("prefix")
            .agg(F.sum("n").alias("n"))
            .filter(col("n") > skew_threshold)
        )
        partitioner = PrefixPartitioner(
            window, (*partitioner.split, skewed_prefixes.toArrow()["prefix"].to_numpy())
        )
        if not len(partitioner.split[-1]):
            break

    partitioner_bc = share(spark, partitioner)
    schema = "passage LONG, start INT, end INT"
    partition_fn = partial(
        _partition_suffixes,
        partitioner_bc,
        compute_partition_count(n_suffixes, GROUP_SUFFIXES),
    )
    groups = passages.mapInArrow(partition_fn, "subtree LONG, suffixes BINARY").groupBy(
        "subtree"
    )
    duplicates = groups.applyInArrow(
        lambda group: _find_subtree_duplicates(group, window), schema
    )
    if len(partitioner.split[-1]):
        return duplicates.unionByName(
            passages.mapInArrow(partial(_find_frequent_windows, partitioner_bc), schema)
        )
    return duplicates


def _split_passages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for rows in text_slices(batch["text"]):
            yield batch[rows], Words.split(batch["text"][rows])


def _count_prefixes(
    prefixes: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial suffix counts for the prefixes produced by the latest split."""
    for _, words in _split_passages(batches):
        _, hashes, n_splits = prefixes.value.assign(words)
        new_prefixes, counts = np.unique(
            hashes[n_splits == len(prefixes.value.split)], return_counts=True
        )
        yield pa.record_batch({"prefix": new_prefixes, "n": counts})


def _find_frequent_windows(
    prefixes: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the windows that are too frequent to fit in any group and are therefore known duplicates."""
    for batch, words in _split_passages(batches):
        starts, _, n_splits = prefixes.value.assign(words)
        starts = starts[n_splits == len(prefixes.value.lengths)]
        rows = offsets_to_row_indices(words.offsets)[starts]
        passage_ids = batch["passage"].to_numpy()[rows]
        positions = (starts - words.offsets[rows]).astype(np.int32)
        windows = pa.record_batch(
            {
                "passage": passage_ids,
                "start": positions,
                "end": positions + prefixes.value.window,
            }
        )
        yield windows.filter(passage_ids != SETTLED)


def _partition_suffixes(
    prefixes: Broadcast, n_groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition suffixes by prefix and yield them as compressed lines. Infrequent prefixes share a group."""
    compressor = zstandard.ZstdCompressor(level=1)
    for batch, words in _split_passages(batches):
        starts, hashes, n_splits = prefixes.value.assign(words)
        non_skewed = np.flatnonzero(n_splits < len(prefixes.value.lengths))
        group_order = non_skewed[
            np.argsort(hashes[non_skewed] % n_groups, kind="stable")
        ]
        starts, groups = starts[group_order], hashes[group_order] % n_groups
        writer = _SuffixWriter(
            batch, words.offsets, starts, prefixes.value.window + LOOKAHEAD
        )
        for runs in batched(pairwise(run_offsets(groups)), max(1, n_groups // 16)):
            compressed = [
                compressor.compress(writer.lines(starts[first:stop]))
                for first, stop in runs
            ]
            yield pa.record_batch(
                {
                    "subtree": groups[[first for first, _ in runs]],
                    "suffixes": compressed,
                }
            )


class _SuffixWriter:
    """Serializes passage suffixes as lines of tab-separated :class:`Suffix` fields."""

    def __init__(
        self,
        passages: pa.RecordBatch,
        offsets: np.ndarray,
        leaf_starts: np.ndarray,
        depth: int,
    ):
        self._text = b" ".join(passages["text"].cast(pa.binary()).to_pylist()) + b" "
        self._word_bounds = np.append(
            0, np.flatnonzero(np.frombuffer(self._text, np.uint8) == ord(" ")) + 1
        )
        self._passages = passages["passage"].to_numpy()
        self._offsets = offsets
        self._depth = depth
        # A duplicate can be extended to the left only if the preceding suffix is also in a tree.
        self._follows_leaf = np.zeros(offsets[-1] + 1, bool)
        self._follows_leaf[leaf_starts + 1] = True
        self._follows_leaf[offsets] = False

    def lines(self, starts: np.ndarray) -> bytes:
        text = self._text
        rows = np.searchsorted(self._offsets, starts, side="right") - 1
        stops = np.minimum(starts + self._depth, self._offsets[rows + 1])
        bounds = self._word_bounds[
            np.column_stack([starts - self._follows_leaf[starts], starts, stops])
        ]
        fields = np.column_stack(
            [bounds, self._passages[rows], starts - self._offsets[rows]]
        )
        return b"\n".join(
            b"%b\t%b\t%d\t%d"
            % (text[start:stop], text[prev_start:start], passage_id, position)
            for prev_start, start, stop, passage_id, position in fields.tolist()
        )


def _parse_suffix(line: bytes) -> Suffix:
    words, prev_word, passage_id, position = line.split(b"\t")
    return Suffix(words, prev_word, int(passage_id), int(position))


def _find_subtree_duplicates(group: pa.Table, window: int) -> pa.Table:
    """Return the duplicate spans for one subtree's internal nodes that are at least ``window`` words deep.

    A node that is not left-maximal is contained in another repeat. Its leaves are only emitted every
    ``LOOKAHEAD + 1`` positions, which is enough to cover duplicates longer than the maximum tree depth.
    """
    decompress = zstandard.ZstdDecompressor().decompress
    lines = sorted(
        line
        for compressed in group["suffixes"].to_pylist()
        for line in decompress(compressed).split(b"\n")
    )
    spans = [
        (leaf.passage, leaf.position, leaf.position + node.depth)
        for node in internal_nodes(map(_parse_suffix, lines))
        if node.depth >= window
        for leaf in node.leaves
        if leaf.passage != SETTLED
        and (node.is_maximal_repeat or leaf.position % (LOOKAHEAD + 1) == 0)
    ]
    passage_ids, starts, ends = np.array(spans, np.int64).reshape(-1, 3).T
    return pa.table(
        {
            "passage": passage_ids,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )
