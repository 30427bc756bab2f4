"""Subword segmentation lattices and the forward-backward algorithm over them."""

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd

from comeback.llm.arrays import offsets_to_row_indices, run_offsets


class PieceTrie:
    """A trie over a vocabulary of byte strings. Every single byte is a piece, so any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        pieces = list(
            dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        )
        self.piece_lengths = np.array([len(piece) for piece in pieces])
        # Edges are keyed by ``256 * node + byte``. The edge at index i leads to node i + 1.
        edges, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = edges.setdefault(256 * node + byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self.piece_at = np.full(len(edges) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(pieces))

    @classmethod
    def from_ranks(cls, path: str) -> "PieceTrie":
        """Build a trie from a rank file with one base64-encoded piece and its rank per line."""
        return cls(
            [
                base64.b64decode(line.split(b" ")[0])
                for line in Path(path).read_bytes().splitlines()
            ]
        )

    def children(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the child node for each (node, byte) pair, or 0 if there is no such edge."""
        return self._edges.get_indexer(256 * nodes + next_bytes) + 1


class Lattice:
    """A segmentation lattice for a batch of words, with a state per byte boundary and an edge per piece occurrence.

    Sums are computed in log space to support words of any length, such as those in scripts written without spaces.
    """

    def __init__(self, trie: PieceTrie, data: np.ndarray, offsets: np.ndarray):
        """Find all piece occurrences in a ragged byte array with one row per word."""
        byte_to_word = offsets_to_row_indices(offsets).astype(np.int32)
        word_ids = np.arange(len(offsets) - 1)
        self._first_states = offsets[:-1] + word_ids
        self._last_states = offsets[1:] + word_ids
        self._n_states = len(data) + len(word_ids)
        positions = np.arange(len(data)) - offsets[byte_to_word]
        positions = positions.astype(np.min_scalar_type(positions.max(initial=0)))

        # Edges are stored as (source states, pieces), grouped by length and sorted by position within the word.
        self._edges = []
        steps = [np.empty((0, 4), np.int64)]
        starts = positions.argsort(kind="stable").astype(np.int32)
        nodes = np.zeros(len(data), np.int64)
        while len(starts):
            length = len(self._edges) + 1
            nodes = trie.children(nodes, data[starts + length - 1])
            pieces = trie.piece_at[nodes]
            matches = starts[pieces >= 0]
            self._edges.append((matches + byte_to_word[matches], pieces[pieces >= 0]))
            runs = run_offsets(positions[matches])
            steps.append(
                np.column_stack(
                    np.broadcast_arrays(
                        positions[matches[runs[:-1]]], length, runs[:-1], runs[1:]
                    )
                )
            )
            can_extend = (nodes > 0) & (
                starts + length < offsets[byte_to_word[starts] + 1]
            )
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        steps = np.concatenate(steps)
        self._steps = steps[steps[:, 0].argsort(kind="stable"), 1:]

    def _walk(
        self, steps: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the edge sources, targets and pieces for each (position, length) step, across all words."""
        for length, start, stop in steps:
            sources, pieces = self._edges[length - 1]
            yield sources[start:stop], sources[start:stop] + length, pieces[start:stop]

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Run the forward pass, returning the log of the total probability of all paths to each state."""
        alpha = np.full((self._n_states, *log_probs.shape[1:]), -np.inf)
        alpha[self._first_states] = 0
        for sources, targets, pieces in self._walk(self._steps):
            alpha[targets] = np.logaddexp(
                alpha.take(targets, 0),
                alpha.take(sources, 0) + log_probs.take(pieces, 0),
            )
        return alpha

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word, marginalized over all segmentations.

        If ``probabilities`` has one row per model, so does the result.
        """
        return self._forward(np.log(probabilities.T, order="C"))[self._last_states].T

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece over all segmentations, weighted by ``word_counts``."""
        log_probs = np.log(probabilities)
        alpha = self._forward(log_probs)
        beta = np.full(self._n_states, -np.inf)
        counts = np.zeros(len(log_probs))
        beta[self._last_states] = np.log(word_counts) - alpha[self._last_states]
        for sources, targets, pieces in self._walk(self._steps[::-1]):
            edge_beta = log_probs[pieces] + beta[targets]
            beta[sources] = np.logaddexp(beta[sources], edge_beta)
            np.add.at(counts, pieces, np.exp(alpha[sources] + edge_beta))
        return counts
