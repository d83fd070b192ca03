"""Split texts into words that each use a single Unicode script."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from daycast.llm.arrays import run_start_mask, to_code_points

# Unicode blocks of the common scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script ID 0 is reserved for non-letters, and 1 for letters outside the ranges above.
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2


class ScriptWords(NamedTuple):
    """Word spans and script IDs for a batch of texts.

    ``letters`` holds the lowercased code points of all texts, with 0 for non-letters and between texts. The word
    ``starts`` and ``stops`` and the ``text_starts`` index into it, and ``bounds`` delimits each text's words.
    """

    letters: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    scripts: np.ndarray
    bounds: np.ndarray


class Alphabet:
    """Lookup tables for the script ID and lowercase form of every Unicode letter."""

    def __init__(self):
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        is_letter = np.strings.isalpha(code_points.view("U1"))
        self._scripts = is_letter.astype(np.uint8)
        for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=2):
            for first, last in blocks:
                self._scripts[first : last + 1] *= script_id
        self._lower = code_points * is_letter
        for upper_code_point in np.flatnonzero(
            is_letter & np.strings.isupper(code_points.view("U1"))
        ):
            self._lower[upper_code_point] = ord(chr(upper_code_point).lower()[0])

    def words(self, texts: pa.Array) -> ScriptWords:
        """Split texts into runs of letters from the same script."""
        code_points, text_starts = to_code_points(texts, gap=1)
        script_ids = self._scripts.take(code_points)
        run_starts = np.flatnonzero(run_start_mask(script_ids))
        letter_run_indices = np.flatnonzero(script_ids[run_starts])
        starts = run_starts[letter_run_indices]
        stops = run_starts[letter_run_indices + 1]
        bounds = np.searchsorted(starts, text_starts)
        return ScriptWords(
            self._lower.take(code_points),
            text_starts,
            starts,
            stops,
            script_ids[starts],
            bounds,
        )
