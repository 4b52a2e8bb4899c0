"""Split texts into runs of letters from the same Unicode script."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from changelake.llm.words import counts_to_offsets

# The main Unicode blocks of each script. Letters outside these blocks share one fallback script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)),
}
# Script id 0 is reserved for non-letters, and 1 for letters of any unlisted script.
NUM_SCRIPTS = 2 + len(SCRIPT_RANGES)


@cache
def _build_code_point_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables by code point: a letter flag, plus the script and lowercase form of letters and marks."""
    codes = range(sys.maxunicode + 1)
    categories = np.fromiter(
        (ord(unicodedata.category(chr(code))[0]) for code in codes), np.uint8
    )
    is_letter = categories == ord("L")
    is_word_char = np.isin(categories, list(b"LM"))
    scripts = np.ones(len(codes), np.uint8)
    lowercase = np.zeros(len(codes), np.uint32)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=2):
        for first, last in blocks:
            scripts[first : last + 1] = script_id
    lowercase[is_word_char] = [
        ord(chr(code).lower()[0]) for code in np.flatnonzero(is_word_char).tolist()
    ]
    return is_letter, scripts * is_word_char, lowercase


class ScriptWords:
    """Lowercased words in a batch of texts. Word ``i`` is ``codes[starts[i]:ends[i]]``; all other codes are 0.

    Text ``t`` starts at code point index ``text_offsets[t]`` and word index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        is_letter, script_lookup, lowercase = _build_code_point_tables()
        decoded = [text.decode() + "\n" for text in texts.to_pylist()]
        self.text_offsets = counts_to_offsets(np.fromiter(map(len, decoded), np.int64))
        code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        scripts = script_lookup.take(code_points)
        starts = np.flatnonzero(np.diff(scripts, prepend=np.uint8(NUM_SCRIPTS)))
        lengths = np.diff(starts, append=len(code_points))
        is_word = np.logical_or.reduceat(is_letter.take(code_points), starts)
        self.codes = lowercase.take(code_points) * np.repeat(is_word, lengths)
        self.starts = starts[is_word]
        self.lengths = lengths[is_word]
        self.ends, self.scripts = self.starts + self.lengths, scripts[self.starts]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
