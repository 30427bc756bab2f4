"""Format conversations for training and validate their role order with a state machine.

Turns are range-partitioned, so a very long conversation is spread across many tasks. A first pass maps
every possible start state to an end state for the last conversation in each partition. Composing these
per-partition summaries gives each task its initial state.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    spark_partition_id,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from comeback.llm.arrays import text_slices
from comeback.llm.chat_template import CHATML, INVALID_STATE, START_STATE, ChatTemplate
from comeback.llm.expressions import null_to_empty
from comeback.llm.frames import salt_duplicates, checkpoint_and_cleanup

SEGMENT_TYPE = pa.struct({"text": pa.string(), "loss": pa.bool_()})
TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "position": pa.int64(),
        "state": pa.string(),
        "segments": pa.list_(SEGMENT_TYPE),
    }
)
RANGE_END_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "leads_to": pa.map_(pa.string(), pa.string()),
    }
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "valid": pa.bool_(),
    }
)
ROWS_PER_BATCH = 10_000

# Break ties on a text prefix of this length, then on a hash of the full text, to keep partition bounds small.
TIE_BREAK_CHARS = 32


class Progress(NamedTuple):
    """The number of turns processed and the current state of a conversation."""

    conv_id: int | None
    n_turns: int = 0
    state: str = START_STATE

    def within(self, conv_id: int | None) -> "Progress":
        """Return this progress if ``conv_id`` matches, otherwise the initial progress of a new conversation."""
        return self if conv_id == self.conv_id else Progress(conv_id)


def format_conversations(
    conversations: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Apply the chat template and validate role order, returning one row per turn.

    The output has ``conv_id``, a zero-based ``position``, the ``state`` after the turn, ``segments`` and ``valid``.
    Each segment has a ``text`` and a ``loss`` mask flag; concatenating them gives the formatted conversation.
    No turn is dropped: the first turn with an out-of-order role and all later turns are marked invalid.

    Rows are ordered by ``turn``, nulls last, with ties broken by ``role`` and ``text`` (see ``TIE_BREAK_CHARS``).
    Duplicate rows count as separate turns, and heavily duplicated rows are salted to spread them across tasks.
    A null role or text is treated as empty, texts may be of any length, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces an empty result.
    """
    filled_columns = [null_to_empty(name).alias(name) for name in ("role", "text")]
    turns = conversations.select(col("conv_id").cast("long"), "turn", *filled_columns)
    tie_breakers = [
        "role",
        substring("text", 1, TIE_BREAK_CHARS),
        xxhash64("text"),
        "copy",
    ]
    sort_keys = ["conv_id", asc_nulls_last("turn"), *tie_breakers]
    salted = salt_duplicates(turns, ["conv_id", "turn"])
    partitioned = (
        salted.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("copy")
    )
    partitioned = checkpoint_and_cleanup(
        partitioned.withColumn("range", spark_partition_id())
    )
    summaries = partitioned.drop("text").mapInArrow(
        partial(_summarize_range_end, template), from_arrow_schema(RANGE_END_SCHEMA)
    )
    format_partition = partial(
        _emit_segments, template, _compute_range_starts(summaries.collect())
    )
    return partitioned.mapInArrow(
        format_partition, from_arrow_schema(TURN_SCHEMA)
    ).withColumn("valid", col("state") != INVALID_STATE)


def _summarize_range_end(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the local turn count and start-to-end state mapping of the partition's last conversation."""
    summary = None
    for turn in (turn for batch in batches for turn in batch.to_pylist()):
        if not summary or summary["conv_id"] != turn["conv_id"]:
            summary = {
                **turn,
                "n_turns": 0,
                "leads_to": {state: state for state in template.transitions},
            }
        summary["n_turns"] += 1
        summary["leads_to"] = {
            start_state: template.step(state, turn["role"])
            for start_state, state in summary["leads_to"].items()
        }
    if summary:
        yield pa.RecordBatch.from_pylist([summary], RANGE_END_SCHEMA)


def _compute_range_starts(summaries: list[Row]) -> dict[int, Progress]:
    """Map each partition to the conversation progress at the end of the previous partition."""
    starts, progress = {}, Progress(None)
    for summary in sorted(summaries, key=itemgetter("range")):
        starts[summary.range] = progress
        previous = progress.within(summary.conv_id)
        progress = Progress(
            summary.conv_id,
            previous.n_turns + summary.n_turns,
            summary.leads_to.get(previous.state, INVALID_STATE),
        )
    return starts


def _emit_segments(
    template: ChatTemplate,
    starts: dict[int, Progress],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    progress = None
    for turns in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        formatted = []
        for turn in turns.to_pylist():
            conv_id, position, state = (progress or starts[turn["range"]]).within(
                turn["conv_id"]
            )
            progress = Progress(
                conv_id, position + 1, template.step(state, turn["role"])
            )
            segments = template.segments(turn["role"], turn["text"])
            formatted.append(
                {
                    "conv_id": conv_id,
                    "position": position,
                    "state": progress.state,
                    "segments": segments,
                }
            )
        yield pa.RecordBatch.from_pylist(formatted, TURN_SCHEMA)


def audit_conversations(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Parse formatted turns and compute checksums for verifying that the training text matches the source exactly.

    Return one row per conversation with ``n_turns`` and ``turns_sha256`` (each turn's newline-terminated role
    and text, as parsed from the template delimiters), ``loss_chars`` and ``loss_sha256`` (the unescaped text
    included in the loss), ``formatted_chars`` and ``valid``. Checksums depend on turn order, so each
    conversation is streamed through a single task.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (turn for batch in batches for turn in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        digests = (
            {"conv_id": conv_id, **_digest_conversation(template, conv_turns)}
            for conv_id, conv_turns in conversations
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), DIGEST_SCHEMA)
            for chunk in batched(digests, ROWS_PER_BATCH)
        )

    sorted_turns = turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_turns.mapInArrow(audit_partition, from_arrow_schema(DIGEST_SCHEMA))


def _digest_conversation(template: ChatTemplate, turns: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for turn in turns:
        formatted = "".join(segment["text"] for segment in turn["segments"])
        loss_text = template.unescape(
            "".join(segment["text"] for segment in turn["segments"] if segment["loss"])
        )
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        loss_hash.update(loss_text.encode())
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(formatted)
        totals["valid"] = turn["valid"]
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
