"""Vectorized word segmentation by Unicode script, and character n-gram hashing."""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np

# Unicode ranges per script. All letters outside these ranges share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x2FF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Script ids start at 1, in the order above. 0 is reserved for non-letters.
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
NGRAM_BUCKETS = 1 << 17
NGRAM_ORDERS = 3

_COMBINING_MARK = 255
_WORDS_PER_CHUNK = 16_384
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class WordBatch:
    """The words in a batch of texts, in order. A word is a run of letters in the same script.

    A combining mark belongs to the preceding letter. ``counts`` has one entry per text. ``start``
    (the offset within the text), ``length`` and ``script`` have one entry per word.
    """

    def __init__(self, texts: list[str]) -> None:
        self._points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        script_ids = _build_character_tables()[0][self._points]
        marks = np.flatnonzero(script_ids == _COMBINING_MARK)
        bases = np.where(script_ids[marks - 1] == _COMBINING_MARK, 0, marks - 1)
        script_ids[marks] = script_ids[np.maximum.accumulate(bases)]
        boundaries = np.flatnonzero(script_ids[1:] != script_ids[:-1]) + 1
        self._starts = boundaries[script_ids[boundaries] > 0]
        self._is_letter = script_ids > 0
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.counts = np.diff(np.searchsorted(self._starts, text_starts))
        self.start = self._starts - np.repeat(text_starts[:-1], self.counts)
        self.length = boundaries[script_ids[boundaries - 1] > 0] - self._starts
        self.script = script_ids[self._starts]

    def grams(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (word slice, n-gram hash buckets) per chunk of words, with one column per letter.

        The n-grams are the lowercase letter alone, with the preceding character, and with both
        adjacent characters. All non-letters map to the same padding value.
        """
        for first_word in range(0, len(self.length), _WORDS_PER_CHUNK):
            chunk = slice(first_word, first_word + _WORDS_PER_CHUNK)
            start = self._starts[first_word]
            end = (self._starts[chunk] + self.length[chunk])[-1]
            lowercase = _build_character_tables()[1][self._points[start - 1 : end + 1]]
            letters = np.flatnonzero(self._is_letter[start:end]) + 1
            buckets = np.empty((NGRAM_ORDERS, len(letters)), np.intp)
            hashes = np.uint32(0)
            for order, offset in enumerate((0, -1, 1)):
                hashes = (hashes + lowercase[letters + offset]) * _HASH_MULTIPLIER
                buckets[order] = hashes // (2**32 // NGRAM_BUCKETS)
            yield chunk, buckets


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables for script id and lowercase form (0 for non-word chars)."""
    block_ids = np.full(sys.maxunicode + 1, NUM_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            block_ids[first : last + 1] = script_id
    categories = np.array(
        [unicodedata.category(chr(cp))[0] for cp in range(len(block_ids))]
    )
    script_ids = np.where(
        categories == "M", _COMBINING_MARK, block_ids * (categories == "L")
    ).astype(np.uint8)
    lowercase = np.zeros(len(block_ids), np.uint32)
    lowercase[script_ids > 0] = [
        ord(chr(cp).lower()[0]) for cp in np.flatnonzero(script_ids).tolist()
    ]
    return script_ids, lowercase
