"""Finding and masking credentials: by their form, and by how random a token looks. No Python runs in tasks."""

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    encode,
    exists,
    get,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from comeback.llm.character_models import CharacterModels
from comeback.llm.expressions import (
    let,
    extract_matches,
    merge_spans,
    prefix_scan,
    span,
    with_struct_fields,
)

# The forms of credentials: a pattern, the group that ends it and is the secret, and that group's least length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}

# The kind of the spans that the character models find, and the tokens that they judge.
RANDOM_KIND = "random"
LONG_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}={0,2}"

# UUIDs and ISO timestamps. Only their layout, which a first-order model cannot see, tells them from random strings.
ALLOWLIST_PATTERN = r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|\d{4}-?\d\d-?\d\dT\d\d(-?\d\d){0,2}(-?\d{3})?Z?"

SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)


def find_secrets(
    documents: DataFrame,
    models: CharacterModels,
    min_evidence: float = 10.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``, the spans (``kind``, ``start``, ``end``) in each ``text``, replacing a column of that name.

    A span has one of the ``FORMS``, or is a long token that is more likely random than an identifier by
    ``min_evidence`` nats; a UUID or a timestamp in it is no evidence, though one assigned to a password is a secret.
    Positions count code points, and the end is exclusive. Spans of different kinds may overlap; they are ordered by
    start and then as in ``KINDS``. Texts are scanned whole, each row on its own without a shuffle, whatever the
    other columns hold. A null or empty text has no spans.

    The span of an assignment is its value, the part to mask. With ``whole_matches`` it starts at the keyword.
    """

    def long_enough(least: int) -> Callable[[Column], Column]:
        return lambda secret: length(secret) >= least

    def looks_random(token: Column) -> Column:
        return (
            models.log_likelihood_ratio(regexp_replace(token, ALLOWLIST_PATTERN, "0"))
            >= min_evidence
        )

    spans = [
        _find_match_spans(kind, pattern, group, long_enough(least), whole_matches)
        for kind, (pattern, group, least) in SECRET_PATTERNS.items()
    ]
    spans.append(_find_match_spans(RANDOM_KIND, LONG_TOKEN_PATTERN, 0, looks_random))

    def named(found: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[found["rank"]]
        return struct(
            kind.alias("kind"), found["start"].alias("start"), found["end"].alias("end")
        )

    return with_struct_fields(
        documents, struct(transform(sort_array(concat(*spans)), named).alias("secrets"))
    )


def _find_match_spans(
    kind: str,
    pattern: str,
    group: int,
    is_secret: Callable[[Column], Column],
    whole: bool = False,
) -> Column:
    """The accepted matches of a pattern. A match ends where all matches and gaps up to it have added up to."""
    gaps = split("text", pattern)
    found = extract_matches("text", pattern)
    strides = zip_with(gaps, found, lambda gap, match: length(gap) + length(match))

    def located(covered: Column, end: Column) -> Column:
        fields = (
            (end - length(covered)).alias("start"),
            lit(SECRET_KINDS.index(kind)).alias("rank"),
            end.alias("end"),
        )
        return struct(*fields)

    def accepted(candidates: Column) -> Column:
        places = zip_with(
            found if whole else candidates, prefix_scan(strides, add), located
        )
        spans = array_compact(
            zip_with(
                candidates, places, lambda secret, place: when(is_secret(secret), place)
            )
        )
        return when(exists(candidates, is_secret), spans).otherwise(array())

    return let(extract_matches("text", pattern, group), accepted)


def mask_secrets(scanned: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace the ``secrets`` in each ``text`` by a mask, once for spans that overlap. Null stays null."""

    def masked(spans: Column, wide: Column) -> Column:
        def kept_before(at: Column, stop: Column) -> Column:
            start = coalesce(get(spans, at - 1)["end"], lit(0))
            return decode(
                concat(
                    lit(BOM_UTF32_BE), wide.substr(4 * start + 1, 4 * (stop - start))
                ),
                "UTF-32",
            )

        parts = transform(spans, lambda secret, at: kept_before(at, secret["start"]))
        return array_join(
            array_append(parts, kept_before(size(spans), length("text"))), mask
        )

    merged = merge_spans(
        transform("secrets", lambda secret: span(secret["start"], secret["end"]))
    )
    # With four bytes to each character, a part is found without reading the text before it.
    text = let(
        merged,
        lambda spans: let(encode("text", "UTF-32"), lambda wide: masked(spans, wide)),
    )
    return scanned.withColumn(
        "text", when(size("secrets") > 0, text).otherwise(col("text"))
    )
