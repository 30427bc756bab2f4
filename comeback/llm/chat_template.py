"""Declarative chat templates: turn formatting, loss masking and valid role sequences."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

# The initial state, and the terminal error state entered when a role has no valid transition.
START_STATE = "start"
INVALID_STATE = "invalid"


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format where each turn is ``turn_start``, the role, a newline, the text, ``turn_end`` and ``separator``.

    ``transitions`` maps each state to the allowed next roles and their resulting states. The loss is
    computed on the text of ``loss_roles`` turns, and also on their end marker if ``learn_turn_end`` is set.
    Turn markers, ``reserved`` strings and backslashes within a role or text are escaped with a backslash.
    """

    turn_start: str
    turn_end: str
    transitions: Mapping[str, Mapping[str, str]]
    loss_roles: frozenset[str]
    separator: str = "\n"
    learn_turn_end: bool = False
    reserved: tuple[str, ...] = ()

    def __post_init__(self):
        first_chars = {marker[:1] for marker in self._marks}
        if any(
            len(marker) < 2
            or {"\\", "\n"} & set(marker)
            or first_chars & set(marker[1:])
            for marker in self._marks
        ):
            raise ValueError(
                "Marks need two characters, no backslash or line break, and a first character that no mark has inside"
            )

    def step(self, state: str, role: str) -> str:
        """Return the next state after a turn by ``role``."""
        return self.transitions.get(state, {}).get(role, INVALID_STATE)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Format a turn as ``(text, include_in_loss)`` segments."""
        include_in_loss = role in self.loss_roles
        return [
            (self.turn_start + self.escape(role).replace("\n", "\\\n") + "\n", False),
            (self.escape(text), include_in_loss),
            (self.turn_end, include_in_loss and self.learn_turn_end),
            (self.separator, False),
        ]

    def escape(self, text: str) -> str:
        """Double every backslash and insert one after the first character of every marker."""
        return self._escapable.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape`."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each turn in a formatted conversation, using only its markers as delimiters."""
        for turn in formatted.split(self.turn_start)[1:]:
            body = turn[: turn.index(self.turn_end)]
            role = re.match(r"(?:\\.|[^\\\n])*+", body, re.DOTALL)[0]
            yield self.unescape(role), self.unescape(body[len(role) + 1 :])

    @property
    def _marks(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, *self.reserved

    @cached_property
    def _escapable(self) -> re.Pattern:
        marker_patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self._marks
        )
        return re.compile("|".join([r"\\", *marker_patterns]))


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    turn_end="<|im_end|>",
    reserved=("<|endoftext|>",),
    loss_roles=frozenset({"assistant"}),
    transitions={
        START_STATE: {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
)
