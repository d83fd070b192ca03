"""A chat template that serializes conversations to text and parses them back losslessly."""

import re
from collections.abc import Iterable

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>"


class ChatTemplate:
    r"""Formats a turn as ``<turn>role<text>text</turn>`` followed by a newline.

    Markers and ``reserved`` strings inside roles and texts are escaped by inserting a backslash after their first
    character, even if backslashes are already there: ``</turn>`` becomes ``<\/turn>``. All other text is unchanged.
    """

    def __init__(self, reserved: Iterable[str] = ()):
        control_strings = (TURN_START, TEXT_START, TURN_END, *reserved)
        parts = [
            (re.escape(control[0]), re.escape(control[1:]))
            for control in control_strings
        ]
        self._to_escape = re.compile(
            "|".join(rf"{first}(?=\\*{rest})" for first, rest in parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{first}\\(?=\\*{rest})" for first, rest in parts)
        )

    def escape(self, text: str) -> str:
        """Escape all control strings in ``text``."""
        return self._to_escape.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return self._escaped.sub(lambda match: match[0][0], text)

    def parts(self, role: str, text: str) -> tuple[str, str, str]:
        """Return a turn's prefix, escaped text and suffix."""
        return (
            f"{TURN_START}{self.escape(role)}{TEXT_START}",
            self.escape(text),
            f"{TURN_END}\n",
        )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
        turns = (
            turn.removeprefix(TURN_START).split(TEXT_START)
            for turn in formatted.split(f"{TURN_END}\n")[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]
