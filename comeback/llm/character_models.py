"""First-order character-level Markov models for distinguishing random strings from ordinary identifiers."""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    create_map,
    explode,
    get,
    initcap,
    instr,
    length,
    lit,
    lower,
    pmod,
    replace,
    sha1,
    split,
    substring,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from comeback.llm.expressions import let, extract_matches, total
from comeback.llm.frames import bounded_sample

CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-=")
ALPHABET = "".join(CHAR_CLASSES)

# State 0 represents both the start of a token and any character outside the alphabet.
N_STATES = len(ALPHABET) + 1
STATE_TO_CLASS = [
    -1,
    *(class_id for class_id, chars in enumerate(CHAR_CLASSES) for _ in chars),
]

# Weight of the character-class model in each transition probability. Words unseen in training still
# follow the transitions between lowercase, uppercase and digits that are typical of identifiers.
CLASS_INTERPOLATION_WEIGHT = 0.5

# Common source code words, used to generate identifiers regardless of the corpus language.
CODE_WORDS = """
    access account add application array async buffer build cache callback check client config connection context
    count create data default delete document element error event exception factory field file filter format get
    group handler http index input instance item json key length list load manager map max message method model
    name number object option output parse path process provider query queue read request response result schema
    server service session set size source state status stream string table test time type update user util
    validate value version view window with work write
""".split()


@dataclass(frozen=True)
class CharacterModels:
    """Per-transition log-likelihood ratios of the random-string model to the identifier model."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in nats. Positive values suggest a random string."""
        ratios = split(
            lit(",".join(f"{ratio:.4f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        return total(
            transform(
                _encode_transitions(token), lambda transition: ratios[transition]
            ),
            "double",
        )


def _encode_transitions(token: Column) -> Column:
    """Encode each character transition as ``prev_state * N_STATES + state``."""

    def encode_pairs(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * N_STATES + state,
        )

    return let(
        transform(split(token, ""), lambda character: instr(lit(ALPHABET), character)),
        encode_pairs,
    )


def train_character_models(samples: DataFrame) -> CharacterModels:
    """Fit both models on transition counts from labelled samples (``token``, ``is_secret``), skipping nulls."""
    valid_samples = samples.filter(col("is_secret").isNotNull() & (length("token") > 0))
    transitions = valid_samples.select(
        "is_secret", explode(_encode_transitions(col("token"))).alias("transition")
    )
    counts = {True: Counter(), False: Counter()}
    for is_secret, transition, count in (
        transitions.groupBy("is_secret", "transition").count().collect()
    ):
        counts[is_secret][divmod(transition, N_STATES)] = count
    pairs = zip(
        _estimate_transition_matrix(counts[True]),
        _estimate_transition_matrix(counts[False]),
        strict=True,
    )
    return CharacterModels(
        tuple(math.log(p_random / p_identifier) for p_random, p_identifier in pairs)
    )


def _estimate_transition_matrix(counts: Counter) -> list[float]:
    """Estimate the row-major transition matrix, interpolating character and character-class probabilities."""
    state_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    class_sizes = Counter(STATE_TO_CLASS)
    for (prev_state, state), count in counts.items():
        state_totals[prev_state] += count
        class_counts[STATE_TO_CLASS[prev_state], STATE_TO_CLASS[state]] += count
        class_totals[STATE_TO_CLASS[prev_state]] += count

    def estimate_probability(prev_state: int, state: int) -> float:
        source = STATE_TO_CLASS[prev_state]
        target = STATE_TO_CLASS[state]
        p_class = (
            (class_counts[source, target] + 1)
            / (class_totals[source] + len(class_sizes))
            / class_sizes[target]
        )
        p_character = (counts[prev_state, state] + p_class) / (
            state_totals[prev_state] + 1
        )
        return (
            CLASS_INTERPOLATION_WEIGHT * p_class
            + (1 - CLASS_INTERPOLATION_WEIGHT) * p_character
        )

    return [
        estimate_probability(prev_state, state)
        for prev_state in range(N_STATES)
        for state in range(N_STATES)
    ]


def generate_labelled_samples(
    documents: DataFrame, max_documents: int = 200, n_phrases: int = 2000
) -> DataFrame:
    """Generate synthetic training samples for use when no hand-labelled data exists. None is a real secret.

    Up to ``n_phrases`` three-word phrases from ``max_documents`` documents, plus ``n_phrases`` from ``CODE_WORDS``,
    are formatted as identifiers in common naming styles. Their hashes, in common encodings, are labelled as secrets.
    """
    texts = bounded_sample(documents.select("doc_id", "text"), max_documents)
    corpus_phrases = texts.select(
        explode(
            extract_matches("text", r"\b[a-z]{1,30} [a-z]{1,30} [a-z]{1,30}\b")
        ).alias("phrase")
    )
    corpus_phrases = (
        corpus_phrases.distinct().orderBy(xxhash64("phrase"), "phrase").limit(n_phrases)
    )
    code_words = split(lit(" ".join(CODE_WORDS)), " ")
    sampled_words = [
        code_words[pmod(F.hash("id", lit(position)), len(CODE_WORDS))]
        for position in range(3)
    ]
    phrases = corpus_phrases.union(
        documents.sparkSession.range(n_phrases).select(concat_ws(" ", *sampled_words))
    )
    tokens = create_map(
        lit(False),
        _generate_identifiers(col("phrase")),
        lit(True),
        _generate_random_strings(col("phrase")),
    )
    tokens_by_label = phrases.select(explode(tokens).alias("is_secret", "tokens"))
    return tokens_by_label.select(explode("tokens").alias("token"), "is_secret")


def _generate_identifiers(phrase: Column) -> Column:
    digits = pmod(xxhash64(phrase), lit(10**18)).cast("string")
    return array(
        *(
            replace(phrase, lit(" "), lit(separator))
            for separator in ("", "_", "-", "/", "__", "--")
        ),
        translate(initcap(phrase), " ", ""),
        translate(upper(phrase), " ", "_"),
        concat(translate(initcap(phrase), " ", ""), substring(digits, 1, 2)),
        concat_ws("_", translate(phrase, " ", "_"), substring(digits, 1, 4)),
        concat_ws(
            "-",
            substring(digits, 1, 4),
            substring(digits, 5, 2),
            translate(phrase, " ", "-"),
        ),
        digits,
    )


def _generate_random_strings(phrase: Column) -> Column:
    digest = sha1(phrase)
    encoded = base64(unhex(digest))
    base36 = concat(
        conv(substring(digest, 1, 15), 16, 36), conv(substring(digest, 16, 15), 16, 36)
    )
    return array(
        digest,
        upper(digest),
        encoded,
        translate(encoded, "+/=", "-_"),
        base36,
        lower(base36),
    )
