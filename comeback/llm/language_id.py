"""Language identification using unigram models over a shared, fixed vocabulary of subword pieces.

Each language is a probability distribution over pieces, fitted by expectation-maximisation (EM). The likelihood
of a text is summed over all segmentations of its words, so each language can favour different segmentations.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode

from comeback.llm.arrays import Words, from_binary, offsets_to_row_indices, text_slices
from comeback.llm.expressions import with_struct_fields, split_words
from comeback.llm.frames import (
    bounded_sample,
    set_default_arrow_batch_size,
    checkpoint_and_cleanup,
    share,
)
from comeback.llm.lattice import Lattice, PieceTrie

UNDETERMINED = "und"

# Limits the size of the broadcast model, which takes 8 bytes per (language, piece) pair in every task.
MAX_LANGUAGES = 500

# Number of languages scored at a time. Bounds the memory a task needs for the forward sums.
LANGUAGES_PER_PASS = 8

# Probability mass spread uniformly over all pieces, so that no piece has zero probability.
SMOOTHING = 1e-3

LETTER_PATTERN = r"\p{L}"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}]+"


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models with one row of piece ``probabilities`` for each of the sorted ``languages``."""

    trie: PieceTrie
    languages: list[str]
    probabilities: np.ndarray

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the lattice of the lowercased words, keeping only runs of letters, each prefixed with a space."""
        letters = pc.replace_substring_regex(
            pc.utf8_lower(words.cast(pa.string())), NON_LETTER_PATTERN, " "
        )
        normalized = pc.ascii_rtrim(
            pc.binary_join_element_wise("", pc.ascii_ltrim(letters, " "), " "), " "
        )
        return Lattice(self.trie, *from_binary(normalized, np.uint8))

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability.

        The prior is uniform over the languages and a background model in which all pieces are equally likely.
        Text that resembles none of the trained languages therefore scores near 0.
        """
        words = Words.split(texts)
        lattice = self.lattice(words.vocabulary)
        row_indices = offsets_to_row_indices(words.offsets)
        n_pieces = len(self.trie.piece_lengths)
        model_batches = batched(
            [*self.probabilities, np.full(n_pieces, 1 / n_pieces)], LANGUAGES_PER_PASS
        )
        word_log_probs = (
            row
            for models in model_batches
            for row in lattice.log_likelihoods(np.array(models))
        )
        log_probs = np.array(
            [
                np.bincount(row_indices, row[words.codes], len(texts))
                for row in word_log_probs
            ]
        )
        best = log_probs[: max(len(self.languages), 1)].argmax(axis=0)
        scores = np.exp(
            log_probs[best, np.arange(len(texts))]
            - np.logaddexp.reduce(log_probs, dtype=float)
        )
        has_letter = pc.match_substring_regex(
            texts.fill_null(""), LETTER_PATTERN
        ).to_numpy(zero_copy_only=False)
        can_predict = has_letter & bool(self.languages)
        labels = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(can_predict, best, len(self.languages))
        )
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores * can_predict)], ["lang_pred", "score"]
        )


def train_language_model(
    documents: DataFrame,
    vocabulary_path: str,
    max_documents: int = 1000,
    iterations: int = 3,
) -> LanguageModel:
    """Train on at most ``max_documents`` texts per language in ``lang``, sampled by a hash of ``doc_id``.

    ``vocabulary_path`` is the rank file of a byte-level tokenizer. Rows with a null language or no letters are
    ignored; if no rows remain, the model has no languages. Every task holds the full model, so more than
    ``MAX_LANGUAGES`` distinct values, which usually indicates dirty data, raises ``ValueError``.
    """
    labelled = documents.select("doc_id", "lang", "text").dropna(
        subset=["lang", "text"]
    )
    sample = bounded_sample(labelled, max_documents, per="lang")
    words = sample.select("lang", explode(split_words("text")).alias("word"))
    words = checkpoint_and_cleanup(
        words.groupBy("lang", "word").count().filter(col("word").rlike(LETTER_PATTERN))
    )
    languages = sorted(
        row.lang for row in words.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"A model can hold {MAX_LANGUAGES} languages at most; set lang to null where it names none"
        )

    trie = PieceTrie.from_ranks(vocabulary_path)
    n_pieces = len(trie.piece_lengths)
    model = LanguageModel(
        trie, languages, np.full((len(languages), n_pieces), 1 / n_pieces)
    )
    for _ in range(iterations):
        model_bc = share(documents.sparkSession, model)
        partial_counts = words.mapInArrow(
            partial(_expected_counts, model_bc), "language LONG, piece LONG, n DOUBLE"
        )
        totals = (
            partial_counts.groupBy("language", "piece")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        model_bc.unpersist()
        counts = np.zeros_like(model.probabilities)
        counts[totals["language"].to_numpy(), totals["piece"].to_numpy()] = totals[
            "n"
        ].to_numpy()
        frequencies = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
        model = replace(
            model, probabilities=(1 - SMOOTHING) * frequencies + SMOOTHING / n_pieces
        )
    return model


def _expected_counts(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = shared.value
    counts = np.zeros_like(model.probabilities)
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            lang_rows = batch.filter(pc.equal(batch["lang"], lang))
            lang_id = model.languages.index(lang)
            lattice = model.lattice(lang_rows["word"])
            counts[lang_id] += lattice.expected_counts(
                model.probabilities[lang_id], lang_rows["count"].to_numpy()
            )
    lang_ids, piece_ids = np.nonzero(counts)
    yield pa.record_batch(
        {"language": lang_ids, "piece": piece_ids, "n": counts[lang_ids, piece_ids]}
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` (0 to 1) columns, without a shuffle.

    Predictions depend only on ``text``, which is never truncated, so duplicate rows get the same result and other
    columns are unconstrained. Ties go to the language that sorts first. The result is ``und`` with score 0 if the
    text is null or has no letters, or if the model has no languages. Empty input gives an empty result.
    """
    set_default_arrow_batch_size(documents.sparkSession)
    model_bc = share(documents.sparkSession, model)

    @arrow_udf("lang_pred STRING, score DOUBLE")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model_bc.value.predict(texts[rows]) for rows in text_slices(texts)]
        )

    return with_struct_fields(documents, predict("text"))
