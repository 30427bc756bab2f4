"""Assemble the WARC records of each fetch into one nested row, even if they span archives.

Crawlers link the records of a fetch with ``WARC-Concurrent-To``, but the direction varies: the request may
reference the response or vice versa, and metadata may reference either. Links are resolved using only IDs, so
responses, which account for nearly all the data, are shuffled only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    count,
    explode,
    min_by,
    struct,
    when,
    xxhash64,
)

from comeback.llm.frames import look_up, checkpoint_and_cleanup
from comeback.operators.relational import union_by_name

# A capture consists of a primary record and the auxiliary records linked to it.
PRIMARY_RECORD_TYPES = ("response", "revisit", "resource")
AUXILIARY_RECORD_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response, revisit or resource record, using its ID as ``capture_id``.

    ``request``, ``response`` and ``metadata`` each hold a full record as a struct, or null if it is missing.
    An auxiliary record belongs to a capture if it references or is referenced by the primary record, or if it
    references an auxiliary record linked that way. Shared auxiliary records appear in each of their captures.

    No request or metadata record is dropped. If a capture has several of one type, the first by ``date`` and ID is
    nested with the response. The rest get separate rows with a null response, which keeps row size bounded. So do
    orphan records, which use their own ID as ``capture_id``. Duplicate responses produce duplicate rows, while
    auxiliary records are deduplicated. Null IDs never match, other record types are ignored, and empty input
    produces an empty result.
    """
    record_type = col("record_type")
    nested = records.select(
        "record_id", "record_type", "concurrent_to", struct("*").alias("record")
    )
    nested = checkpoint_and_cleanup(
        nested.filter(record_type.isin(*PRIMARY_RECORD_TYPES, *AUXILIARY_RECORD_TYPES))
    )
    # Break ties on the record's hash because the record may contain a map, which is not orderable.
    precedence = struct(
        "record.date", "record_id", xxhash64(col("record").cast("string"))
    ).alias("precedence")
    auxiliary = nested.filter(record_type.isin(*AUXILIARY_RECORD_TYPES)).join(
        _map_records_to_captures(nested), "record_id", "left"
    )
    auxiliary = checkpoint_and_cleanup(
        auxiliary.select("capture_id", "record_id", "record_type", precedence, "record")
    )

    def get_first_record(type_name: str) -> Column:
        return min_by(
            "record", when(record_type == type_name, col("precedence"))
        ).alias(type_name)

    first_per_capture = checkpoint_and_cleanup(
        auxiliary.dropna(subset="capture_id")
        .groupBy("capture_id")
        .agg(*map(get_first_record, AUXILIARY_RECORD_TYPES))
    )
    responses = nested.filter(record_type.isin(*PRIMARY_RECORD_TYPES))
    responses = responses.select(
        col("record_id").alias("capture_id"), col("record").alias("response")
    )
    captures = union_by_name(
        responses.join(first_per_capture, "capture_id", "left"),
        _get_unmatched_records(auxiliary, first_per_capture),
    )
    return captures.select("capture_id", "request", "response", "metadata")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column with the ``response`` and ``metadata`` of the capture each revisit refers to.

    The column is null for non-revisit rows and for revisits whose original is missing from ``captures``.
    """
    captures = checkpoint_and_cleanup(captures)
    target = when(col("response.record_type") == "revisit", col("response.refers_to"))
    revisits = captures.filter(target.isNotNull()).withColumn("target", target)
    revisit_counts = revisits.groupBy("target").agg(count("*").alias("n_rows"))
    non_revisits = captures.filter(col("response.record_type") != "revisit")
    originals = non_revisits.join(
        revisit_counts, col("capture_id") == col("target")
    ).groupBy("target", "n_rows")
    originals = originals.agg(
        any_value(struct("response", "metadata")).alias("original")
    )
    resolved = look_up(
        revisits, originals, "target", spread_by=col("capture_id"), narrow=False
    )
    return union_by_name(captures.filter(target.isNull()), resolved.drop("target"))


def _map_records_to_captures(records: DataFrame) -> DataFrame:
    """Resolve record links into distinct (``record_id``, ``capture_id``) pairs."""
    is_primary = col("record_type").isin(*PRIMARY_RECORD_TYPES)
    links = records.select(
        is_primary.alias("from_outcome"),
        "record_id",
        explode("concurrent_to").alias("named"),
    )
    links = checkpoint_and_cleanup(links.dropna().distinct())
    auxiliary_links = links.filter(~col("from_outcome"))

    def find_referencing_records(targets: DataFrame) -> DataFrame:
        return auxiliary_links.join(
            targets.toDF("named", "capture_id"), "named"
        ).select("record_id", "capture_id")

    primary_ids = (
        records.filter(is_primary)
        .select("record_id", col("record_id").alias("capture_id"))
        .distinct()
    )
    direct_links = checkpoint_and_cleanup(
        find_referencing_records(primary_ids).union(
            links.filter("from_outcome").select("named", "record_id")
        )
    )
    return checkpoint_and_cleanup(
        direct_links.union(find_referencing_records(direct_links)).distinct()
    )


def _get_unmatched_records(
    auxiliary: DataFrame, first_per_capture: DataFrame
) -> DataFrame:
    """Return a separate row for each auxiliary record that is not nested with a response."""
    record_ids = array(*(col(name)["record_id"] for name in AUXILIARY_RECORD_TYPES))
    matched_keys = first_per_capture.select(
        "capture_id", explode(record_ids).alias("record_id")
    )
    unmatched = auxiliary.join(matched_keys, matched_keys.columns, "left_anti")
    # Records with a null ID are deduplicated by content.
    unmatched = unmatched.groupBy(
        "capture_id", "record_id", when(col("record_id").isNull(), col("precedence"))
    )
    records = unmatched.agg(min_by("record", "precedence").alias("record"))
    record_columns = [
        when(col("record.record_type") == name, col("record")).alias(name)
        for name in AUXILIARY_RECORD_TYPES
    ]
    return records.select(
        coalesce("capture_id", "record_id").alias("capture_id"), *record_columns
    )
