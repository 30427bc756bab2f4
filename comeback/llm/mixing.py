"""Mix sources to target weights using a low-discrepancy schedule. No Python code runs on executors.

Each source's documents are shuffled, repeated as needed, and split into blocks with a fixed word count.
The schedule has one slot per block. Bit-reversing the slot numbers gives the van der Corput sequence, which
is mapped through the sources' cumulative weights. Any contiguous range of the schedule then approximates the
target mix, and the full schedule matches it exactly. A source's n-th slot is assigned its n-th shuffled block.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    getbit,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from comeback.functions.columns import null_to_zero
from comeback.llm.expressions import select_words, split_words
from comeback.llm.frames import (
    MAX_UNSALTED_DUPLICATES,
    add_offsets,
    replicate_rows,
    compute_total,
    compute_partition_count,
    row_hash,
    checkpoint_and_cleanup,
    text_hash,
)
from comeback.operators.relational import broadcast_if_small, add_row_number

# Unique key of a corpus row. ``copy`` numbers the duplicates that match on the other columns.
ROW_KEY = ("doc_id", "source", "text_hash", "copy")

# Target number of words per output partition.
PARTITION_WORDS = 4 << 20


class Mix(NamedTuple):
    """The result of :func:`mix_sources`.

    ``sizes`` has each document's ``ROW_KEY``, ``size``, ``source_size`` and its source's ``target``.
    ``schedule`` has one row per piece, positioned by ``slot`` and ``offset``: ``length`` words from ``start`` of the
    document with that key, in the given ``epoch``. Slot numbers may have gaps.
    """

    sizes: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``sizes`` with each document's slot range and number of words ``taken``, including repeats.

        ``first_slot`` and ``last_slot`` are the document's earliest and latest slots, or null if it is not scheduled.
        """
        usage_stats = self.schedule.groupBy(_document_key(), "copy").agg(
            F.sum("length").alias("taken"),
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
        )
        joined = self.sizes.select("*", _document_key()).join(
            usage_stats, ["document", "copy"], "left"
        )
        return joined.withColumn("taken", null_to_zero("taken")).drop("document")


def _document_key(hash_col: Column | str = "text_hash") -> Column:
    """Build the join key shared by a row and its duplicates. Wrapping it in a struct makes equality null-safe."""
    return struct("doc_id", "source", hash_col).alias("document")


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = add_row_number(
        checkpoint_and_cleanup(documents.select("source").distinct()),
        [asc_nulls_last("source")],
        "number",
    )
    weights = lit([float(weight) for weight in cycle])
    return sources.select("source", weights[col("number") % len(cycle)].alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> Mix:
    """Schedule ``budget_ratio`` times the corpus word count, allocated to the sources by ``weight``.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the other sources.
    Each source contributes its target, rounded to a whole word. The result is deterministic for any partitioning.

    Words are split on ASCII whitespace. A null or empty text has size 0 and is never scheduled; a long text spans
    multiple blocks. Null is a valid id and source, and missing weights default to 0. Every row counts as a
    separate document, including duplicate rows and rows with duplicate ids. Other columns are ignored, and empty
    input gives an empty mix.
    """
    word_counts = documents.select(
        "doc_id",
        "source",
        text_hash(),
        size(split_words("text")).cast("long").alias("size"),
    )
    sizes = replicate_rows(
        word_counts.groupBy(word_counts.columns).count(), word_counts.columns, "count"
    )
    sizes = checkpoint_and_cleanup(sizes.withColumn("origin", struct("source")))
    sources = _allocate_source_targets(sizes, weights, budget_ratio, max_epochs)
    sources = sources.withColumn("n_blocks", ceil(col("quota") / block_words))
    sources = checkpoint_and_cleanup(
        add_offsets(sources, ["origin"], "n_blocks", "first_block")
    )
    n_sources = sources.count()
    sizes = sizes.join(broadcast_if_small(sources, n_sources), "origin")
    pieces = _split_epochs_into_blocks(sizes, n_sources, block_words, seed).join(
        _slots(sources, n_sources, seed), "block"
    )
    return Mix(
        sizes.select(*ROW_KEY, "size", "source_size", "target"),
        pieces.select("slot", "offset", *ROW_KEY, "epoch", "start", "length"),
    )


def build_mixed_documents(documents: DataFrame, mix: Mix) -> DataFrame:
    """Return one row of ``documents`` per scheduled occurrence of a document, in schedule order.

    Rows are ordered by the position of their first word. The output is range-partitioned and sorted within
    partitions, so written files preserve the order and any long range of rows approximates the target mix.

    The document that reaches its source's target is truncated to the scheduled words.
    Rows with the same id, source and text all get their other columns from one representative row.
    """
    representative = max_by(struct("*"), row_hash(documents)).alias("row")
    deduplicated = documents.groupBy(_document_key(text_hash())).agg(
        representative, count("*").alias("count")
    )
    occurrences = mix.schedule.groupBy(_document_key(), "copy", "epoch").agg(
        F.sum("length").cast("int").alias("taken"),
        *(min_by(name, "start").alias(name) for name in ("slot", "offset")),
    )
    occurrences = checkpoint_and_cleanup(
        occurrences.join(
            mix.sizes.select(_document_key(), "copy", "size"), ["document", "copy"]
        )
    )
    n_words, n_slots = occurrences.agg(
        null_to_zero(F.sum("taken")), null_to_zero(F.max("slot")) + 1
    ).first()
    if mix.sizes.filter(col("copy") >= MAX_UNSALTED_DUPLICATES).isEmpty():
        scheduled = deduplicated.join(occurrences, "document")
    else:
        # Shuffle the texts again to avoid skew: otherwise a single task would write all duplicates of a row.
        scheduled = replicate_rows(deduplicated, ["document"], "count").join(
            occurrences, ["document", "copy"]
        )
    text = col("row.text")
    truncated = select_words(
        text, lambda positions: F.slice(positions, 1, col("taken"))
    )
    row = col("row").withField(
        "text", when(col("taken") < col("size"), truncated).otherwise(text)
    )
    # Occupied slots are evenly distributed, so equal-width ranges balance the partitions without a sampling pass.
    n_partitions = max(
        compute_partition_count(n_words, PARTITION_WORDS),
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    partition_id = floor(
        col("slot") / compute_partition_count(n_slots, n_partitions)
    ).cast("int")
    partitioned = scheduled.select("slot", "offset", row.alias("row")).repartitionById(
        n_partitions, partition_id
    )
    return partitioned.sortWithinPartitions("slot", "offset").select("row.*")


def _allocate_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: raise the words per unit weight until the budget is met."""
    source_weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
    )
    sources = checkpoint_and_cleanup(
        sources.withColumn("weight", greatest("weight", lit(0.0)))
    )
    budget = budget_ratio * compute_total(sources, "source_size")
    capacity = max_epochs * col("source_size")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = capacity <= words_per_weight * col("weight")
        totals = (
            count_if(is_capped),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, col("weight"))),
        )
        n_capped, capped_words, uncapped_weight = sources.agg(*totals).collect()[0]
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped
    target = least(capacity.cast("double"), words_per_weight * col("weight"))
    return sources.withColumns(
        {"target": target, "quota": F.round(target).cast("long")}
    )


def _split_epochs_into_blocks(
    sizes: DataFrame, n_sources: int, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's independently shuffled epochs, truncate to its quota, and split into blocks."""
    epochs = sequence(lit(0), ceil(col("quota") / col("source_size")) - 1)
    occurrences = sizes.filter((col("size") > 0) & (col("quota") > 0)).withColumn(
        "epoch", explode(epochs)
    )
    occurrences = occurrences.select(*ROW_KEY, "size", "epoch", "quota", "first_block")
    sort_keys = [
        "first_block",
        "epoch",
        xxhash64(lit(seed), "epoch", *ROW_KEY),
        *ROW_KEY,
    ]
    with_offsets = checkpoint_and_cleanup(
        add_offsets(occurrences, sort_keys, "size", "position")
    )
    source_offsets = with_offsets.groupBy("first_block").agg(
        F.min("position").alias("source_position")
    )
    begin = col("position") - col("source_position")
    end = least(begin + col("size"), "quota")
    in_quota = with_offsets.join(
        broadcast_if_small(source_offsets, n_sources), "first_block"
    ).filter(begin < end)
    pieces = in_quota.withColumn(
        "own",
        explode(sequence(floor(begin / block_words), floor((end - 1) / block_words))),
    )
    block_begin = col("own") * block_words
    piece_begin = greatest(begin, block_begin)
    piece_end = least(end, block_begin + block_words)
    return pieces.withColumns(
        {
            "block": col("first_block") + col("own"),
            "offset": piece_begin - block_begin,
            "start": piece_begin - begin,
            "length": piece_end - piece_begin,
        }
    )


def _slots(sources: DataFrame, n_sources: int, seed: int) -> DataFrame:
    """Assign a schedule ``slot`` to every ``block``."""
    n_blocks = compute_total(sources, "n_blocks")
    n_bits = max(n_blocks - 1, 1).bit_length()
    reversed_bits = sum(
        getbit("slot", lit(bit)).cast("long") * 2 ** (n_bits - 1 - bit)
        for bit in range(n_bits)
    )
    points = (
        sources.sparkSession.range(2**n_bits)
        .toDF("slot")
        .withColumn("point", reversed_bits)
    )

    # Binned range join: explode each source's interval into the equal-width bins it overlaps (<= 2 * n_sources rows).
    bin_width = compute_partition_count(n_blocks, max(n_sources, 1))
    last_block = col("first_block") + col("n_blocks") - 1
    bins = explode(
        sequence(floor(col("first_block") / bin_width), floor(last_block / bin_width))
    )
    intervals = sources.filter(col("n_blocks") > 0).select(
        "first_block", "n_blocks", bins.alias("cell")
    )
    points = points.withColumn("cell", floor(col("point") / bin_width))
    points = points.join(broadcast_if_small(intervals, 2 * n_sources), "cell")
    points = points.filter(col("point").between(col("first_block"), last_block))

    slots = add_row_number(
        points.select("first_block", "slot"), ["first_block", "slot"], "rank"
    )
    blocks = points.select("first_block", col("point").alias("block"))
    blocks = add_row_number(
        blocks, ["first_block", xxhash64(lit(seed), "block"), "block"], "rank"
    )
    return slots.join(blocks, "rank").select("block", "slot")
