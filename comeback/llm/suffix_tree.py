"""Build one subtree of a word-level suffix tree bottom-up from its sorted suffixes."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, pairwise
from typing import NamedTuple

# Sentinel for a suffix with no preceding word, or a node whose leaves have different preceding words.
NO_WORD = b""


class Suffix(NamedTuple):
    """A suffix's leading ``words`` (each followed by a space), preceding word (``before``) and start location."""

    words: bytes
    before: bytes
    passage: int
    position: int


@dataclass
class Node:
    """An internal node, where two or more suffixes branch after a common prefix of ``depth`` words."""

    depth: int
    leaves: list[Suffix] = field(default_factory=list)
    before: bytes | None = None

    def note_word_before(self, word: bytes) -> None:
        """Record a child's preceding word, or ``NO_WORD`` if it differs from that of earlier children."""
        self.before = word if self.before in (None, word) else NO_WORD

    @property
    def is_maximal_repeat(self) -> bool:
        """Whether the repeat is also left-maximal, i.e. cannot be extended to the left."""
        return self.before == NO_WORD


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length in words of the longest common prefix (LCP) of two suffixes."""
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return left.count(b" ", 0, length - (diff_bits.bit_length() + 7) // 8)


def internal_nodes(suffixes: Iterable[Suffix]) -> Iterator[Node]:
    """Yield the non-root internal nodes in post-order, each with the leaves that are its direct children.

    ``suffixes`` must be sorted. Only the path to the current leaf is held in memory.
    """
    stack = [Node(0)]
    for suffix, next_suffix in pairwise(chain(suffixes, [None])):
        lcp = (
            common_prefix_length(suffix.words, next_suffix.words) if next_suffix else 0
        )
        if lcp > stack[-1].depth:
            stack.append(Node(lcp))
        stack[-1].leaves.append(suffix)
        stack[-1].note_word_before(suffix.before)
        while stack[-1].depth > lcp:
            node = stack.pop()
            yield node
            if stack[-1].depth < lcp:
                stack.append(Node(lcp))
            stack[-1].note_word_before(node.before)
