"""Chat template grammar for rendering and parsing turns, with escaping to guarantee a round trip.

    conversation = begin turn*
    turn         = opening(role) content closing(role) | role_opening content role_closing content end_of_turn

A marker inside content is escaped with a backslash after its first character, so a tokenizer won't recognize it.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple


class GrammarError(ValueError):
    """Raised when text cannot be parsed as a sequence of turns."""


class Turn(NamedTuple):
    """A parsed turn, with the code point offsets of its escaped text in the rendered string."""

    role: str
    text: str
    start: int
    end: int


def _instruction_markers() -> dict[str, tuple[str, str]]:
    return {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """The markers of a chat format. A role missing from ``markers`` is written by name between ``role_markers``."""

    markers: Mapping[str, tuple[str, str]] = field(default_factory=_instruction_markers)
    begin: str = "<s>"
    role_markers: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    end_of_turn: str = "</s>"

    def __post_init__(self):
        openings = [
            self.begin,
            self.role_markers[0],
            *(opening for opening, _ in self.markers.values()),
        ]
        if len(set(openings)) < len(openings) or any(
            len(marker) < 2 or "\\" in marker for marker in self.control_strings
        ):
            raise ValueError(
                "markers need two characters and no backslash, and those that open must differ"
            )

    @cached_property
    def control_strings(self) -> list[str]:
        """All markers, longest first."""
        all_markers = {self.begin, *self.role_markers, self.end_of_turn}.union(
            *self.markers.values()
        )
        return sorted(all_markers, key=lambda marker: (-len(marker), marker))

    def render(self, role: str, text: str) -> tuple[str, Turn, int]:
        """Render a turn so that it round-trips, returning the string, the parsed turn and the number of escape rounds.

        The turn is first rendered unescaped. If it does not parse back to the input, markers in it are escaped. If
        that also fails, the input contains something that looks like an escaped marker, which is then escaped too.
        """
        for rounds, pattern in enumerate((None, self._marker, self._marker_or_escape)):
            name, content = (
                pattern.sub(_add_backslash, part) if pattern else part
                for part in (role, text)
            )
            opening, closing = self.markers.get(role) or (
                name.join(self.role_markers),
                self.end_of_turn,
            )
            rendered = opening + content + closing
            try:
                parsed = list(self.parse(rendered))
            except GrammarError:
                continue
            if [(turn.role, turn.text) for turn in parsed] == [(role, text)]:
                return rendered, parsed[0], rounds
        raise GrammarError(
            "the template's markers overlap, so that escaping cannot tell them from content"
        )

    def parse(self, rendered: str) -> Iterator[Turn]:
        """Parse a conversation, or any sequence of complete turns, in a single left-to-right pass."""
        position = len(self.begin) if rendered.startswith(self.begin) else 0
        while position < len(rendered):
            opening = self._marker.match(rendered, position)
            if opening and opening[0] in self._roles:
                role = self._roles[opening[0]]
                start = opening.end()
                closing = self._expect(self.markers[role][1], rendered, start)
            elif opening and opening[0] == self.role_markers[0]:
                role_closing = self._expect(
                    self.role_markers[1], rendered, opening.end()
                )
                role = self.unescape(rendered[opening.end() : role_closing.start()])
                start = role_closing.end()
                closing = self._expect(self.end_of_turn, rendered, start)
            else:
                raise GrammarError(f"no turn begins at {position}")
            yield Turn(
                role,
                self.unescape(rendered[start : closing.start()]),
                start,
                closing.start(),
            )
            position = closing.end()

    def unescape(self, content: str) -> str:
        return (
            self._escape.sub(lambda match: match[0][0] + match[0][2:], content)
            if "\\" in content
            else content
        )

    def _expect(self, marker: str, rendered: str, position: int) -> re.Match:
        match = self._marker.search(rendered, position)
        if not match or match[0] != marker:
            raise GrammarError(f"the first marker after {position} is not {marker}")
        return match

    @cached_property
    def _roles(self) -> dict[str, str]:
        return {opening: role for role, (opening, _) in self.markers.items()}

    @cached_property
    def _marker(self) -> re.Pattern:
        return self._with_backslashes("")

    @cached_property
    def _escape(self) -> re.Pattern:
        return self._with_backslashes(r"\\+")

    @cached_property
    def _marker_or_escape(self) -> re.Pattern:
        return self._with_backslashes(r"\\*")

    def _with_backslashes(self, pattern: str) -> re.Pattern:
        return re.compile(
            "|".join(
                re.escape(marker[0]) + pattern + re.escape(marker[1:])
                for marker in self.control_strings
            )
        )


def _add_backslash(match: re.Match) -> str:
    return f"{match[0][0]}\\{match[0][1:]}"
