"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. Its result is written
to Parquet and read back, so resuming after a failure repeats at most one stage. All stages process texts
without truncation and return empty output for empty input; all but the last preserve every input column,
regardless of its name.
"""

import logging
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from comeback.llm.character_models import (
    generate_labelled_samples,
    train_character_models,
)
from comeback.llm.frames import parquet_row_position
from comeback.llm.jaccard_join import drop_near_duplicates
from comeback.llm.jobs import END_ID, PIECE_VOCABULARY, TOKENIZER, WEIGHT_CYCLE
from comeback.llm.language_id import (
    LETTER_PATTERN,
    identify_languages,
    train_language_model,
)
from comeback.llm.mixing import cyclic_weights, mix_sources, build_mixed_documents
from comeback.llm.packing import pack_documents
from comeback.llm.secret_scan import find_secrets, mask_secrets
from comeback.llm.tables import read_table, tokenizer_path
from comeback.session import resolve_output_dir
from comeback.sources.folders import create_marker, exists

logger = logging.getLogger(__name__)

MIN_LANGUAGE_SCORE = 0.65

# Marker file written to a stage's output directory on completion.
FINISHED = "_FINISHED"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the corpus languages, and fill in missing ``lang`` values.

    Texts that are null, empty, have no letters or tie between two languages are dropped. Duplicate rows get the same
    result. If no text has a ``lang`` label to train on, all documents containing a letter are returned unchanged.
    """
    model = train_language_model(docs, tokenizer_path(PIECE_VOCABULARY))
    if not model.languages:
        logger.warning(
            "No document names its language, so only those without a letter are dropped"
        )
        return docs.filter(col("text").rlike(LETTER_PATTERN))
    predictions = identify_languages(_pack_rows(docs), model)
    accepted = predictions.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return _unpack_rows(accepted, "lang", coalesce("row.lang", "lang_pred"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each group of exact and near duplicates.

    Identical rows are kept once, and null or empty texts never match other documents. A null or duplicate id does
    not cause a text to be dropped.
    """
    return drop_near_duplicates(docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all detected secrets. No rows are dropped, and null or empty texts are unchanged."""
    masked = mask_secrets(
        find_secrets(
            _pack_rows(docs), train_character_models(generate_labelled_samples(docs))
        )
    )
    return _recompute_n_chars(_unpack_rows(masked, "text", col("text")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match its target weight.

    Rows are returned in schedule order, and upsampled documents keep their ids. Texts without words are dropped,
    duplicate rows count individually, and null is treated as a source of its own.
    """
    return _recompute_n_chars(
        build_mixed_documents(
            docs, mix_sources(docs, cyclic_weights(docs, WEIGHT_CYCLE))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each chunk's token ids and position in a training sequence.

    For Parquet input, sequence ids follow the stored row order, so a trainer that reads by id sees the target
    mix throughout. Every row is packed, including duplicates.
    A null or empty text produces only the end token id.
    """
    return pack_documents(
        docs, tokenizer_path(TOKENIZER), END_ID, position=parquet_row_position(docs)
    )


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all columns in a ``row`` struct to avoid collisions with columns an operator adds."""
    return docs.select("text", struct("*").alias("row"))


def _unpack_rows(df: DataFrame, column_name: str, value: Column) -> DataFrame:
    """Flatten the ``row`` struct back into columns, setting ``column_name`` to ``value``."""
    return df.select(col("row").withField(column_name, value).alias("row")).select(
        "row.*"
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", mask_credentials),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output. Each writes a directory named after it.

    With ``resume``, stages completed in ``output_dir`` by an earlier run on the same documents are skipped.
    Output is never overwritten: an interrupted stage is retried in ``<name>-2``, and so on.
    """
    base_dir = resolve_output_dir(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = (
            _resolve_stage_dir(spark, f"{base_dir}/{name}")
            if resume
            else f"{base_dir}/{name}"
        )
        if not (resume and exists(spark, path)):
            stage(spark, docs, sf_dir).write.parquet(path)
            create_marker(spark, f"{path}/{FINISHED}")
        docs = spark.read.parquet(path)
    return docs


def _resolve_stage_dir(spark: SparkSession, first: str) -> str:
    """Return the first of a stage's attempt directories that is complete or does not exist yet."""
    attempt_dirs = (
        first if attempt == 1 else f"{first}-{attempt}" for attempt in count(1)
    )
    return next(
        path
        for path in attempt_dirs
        if exists(spark, f"{path}/{FINISHED}") or not exists(spark, path)
    )
