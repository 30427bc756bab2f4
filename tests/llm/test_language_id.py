import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from comeback.llm.arrays import from_binary
from comeback.llm.language_id import LanguageModel
from comeback.llm.lattice import Lattice, PieceTrie
from tests.support import rows

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ta ne ri so mu la",
    "bb": "ta ne ör sch ung la",
    "cc": "да не ри со му ла",
}
PIECES = [b"a", b"b", b"ab", b"ba", b"abab", b"bbb"]


def iter_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *suffix_ids]
                for suffix_ids in iter_segmentations(word[len(piece) :])
            )


def test_lattice_sums_over_all_segmentations():
    trie = PieceTrie(PIECES)
    words = [b"abab", b"", b"bbbbababa", b"b"]
    counts = np.array([2, 5, 1, 3])
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(trie.piece_lengths)))
    likelihoods = []
    expected_counts = np.zeros(len(probabilities))
    for word, count in zip(words, counts, strict=True):
        segmentations = [
            (piece_ids, math.prod(probabilities[piece_ids]))
            for piece_ids in iter_segmentations(word)
        ]
        likelihoods.append(sum(probability for _, probability in segmentations))
        for piece_ids, probability in segmentations:
            np.add.at(expected_counts, piece_ids, count * probability / likelihoods[-1])
    lattice = Lattice(trie, *from_binary(pa.array(words), np.uint8))
    assert lattice.log_likelihoods(probabilities) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(probabilities, counts) == pytest.approx(
        expected_counts
    )


def reference_log_likelihood(word: bytes, piece_probs: dict[bytes, float]) -> float:
    forward_log_probs = [0.0]
    for end in range(1, len(word) + 1):
        suffixes = ((start, word[start:end]) for start in range(max(end - 8, 0), end))
        path_log_probs = [
            forward_log_probs[start] + math.log(piece_probs[piece])
            for start, piece in suffixes
            if piece in piece_probs
        ]
        forward_log_probs.append(np.logaddexp.reduce(path_log_probs))
    return forward_log_probs[-1]


def test_scores_for_long_words_and_unspaced_text_match_forward_algorithm():
    pieces = [*PIECES, *(piece.encode() for piece in ("中", "文", "中文", "文本"))]
    pieces = list(dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))]))
    rng = np.random.default_rng(2)
    uniform = np.full(len(pieces), 1 / len(pieces))
    model = LanguageModel(
        PieceTrie(pieces),
        list("abcdefghij"),
        rng.dirichlet(np.full(len(pieces), 1e4), 10),
    )
    texts = [
        "".join(rng.choice(list(letters), size))
        for letters, size in [("ab", 500), ("中文本", 400), ("ab", 3)]
    ]

    piece_distributions = [
        dict(zip(pieces, row, strict=True)) for row in [*model.probabilities, uniform]
    ]
    expected = np.array(
        [
            [
                reference_log_likelihood(f" {text}".encode(), piece_probs)
                for text in texts
            ]
            for piece_probs in piece_distributions
        ]
    )
    lattice = model.lattice(pa.array(texts))
    assert lattice.log_likelihoods(model.probabilities) == pytest.approx(
        expected[:-1], rel=1e-12
    )
    piece_counts = lattice.expected_counts(uniform, np.ones(len(texts)))
    assert piece_counts @ model.trie.piece_lengths == pytest.approx(
        sum(len(text.encode()) + 1 for text in texts)
    )
    languages, scores = (
        field.to_pylist() for field in model.predict(pa.array(texts)).flatten()
    )
    assert languages == [
        model.languages[best_index] for best_index in expected[:-1].argmax(axis=0)
    ]
    assert scores == pytest.approx(
        np.exp(expected[:-1].max(axis=0) - np.logaddexp.reduce(expected))
    )


def test_tie_resolves_to_first_language():
    trie = PieceTrie(PIECES)
    tied_probs = np.full((2, len(trie.piece_lengths)), 1e-4)
    tied_probs[:, : len(PIECES)] = 0.16
    prediction = (
        LanguageModel(trie, ["x", "y"], tied_probs)
        .predict(pa.array(["abba baab bbb"]))[0]
        .as_py()
    )
    assert prediction["lang_pred"] == "x" and 0.4 < prediction["score"] <= 0.5
