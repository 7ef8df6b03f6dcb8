"""Vectorized pre-tokenization that finds byte-level BPE word boundaries for a whole batch.

A word is an English contraction, a run of whitespace, or a run of letters, of digits or of other
visible characters with an optional leading space.
"""

import sys
import unicodedata

import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel

OTHER, LETTER, DIGIT, SPACE = range(4)
# Contraction suffixes, without the leading apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    all_chars = "".join(map(chr, range(len(classes))))
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (DIGIT, r"\p{N}+"),
        (SPACE, r"\p{White_Space}+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    # The tokenizers library treats characters newer than its Unicode tables as "other".
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for code_point in np.flatnonzero(classes):
        is_unassigned = unicodedata.category(all_chars[code_point]) == "Cn"
        if (
            is_unassigned
            and len(pre_tokenizer.pre_tokenize_str("!" + all_chars[code_point])) == 1
        ):
            classes[code_point] = OTHER
    return classes


def word_starts(data: bytes, breaks: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in UTF-8 `data` that start a word. Words never cross `breaks`."""
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    classes = class_table[code_points]
    is_break = np.zeros(len(code_points) + 1, bool)
    is_break[np.searchsorted(offsets, breaks)] = True
    is_break[[0, -1]] = True

    is_start = is_break.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]
    last_space_idx = np.flatnonzero(
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_break[1:-1]
    )
    is_start[last_space_idx] = True
    is_start[last_space_idx[code_points[last_space_idx] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for distance, char in enumerate(suffix, 1):
            positions = positions[~is_break[positions + distance]]
            positions = positions[code_points[positions + distance] == ord(char)]
        is_start[positions + 1] = False
        is_start[positions + 1 + len(suffix)] = True

    byte_mask = np.zeros(len(data), bool)
    byte_mask[offsets] = is_start[:-1]
    return byte_mask
