"""Pre-tokenization for byte-level BPE: split texts into words that merges never cross.

A word is an English contraction suffix; a run of letters, numbers or other symbols with at most one
leading space; or a run of whitespace, excluding its last character if another word follows.
"""

import re
from collections.abc import Sequence

import numpy as np

from viewmart.llm.arrays import flag_changes, concat_ranges
from viewmart.llm.characters import SPACE, classify_code_points
from viewmart.llm.texts import Texts

# Suffixes that follow the apostrophe in a contraction.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def find_word_offsets(texts: Texts, special_tokens: Sequence[bytes]) -> np.ndarray:
    """Return each word's byte offset, then the end offset. A special token is always one word."""
    code_points, byte_offsets = texts.characters()
    classes = classify_code_points(code_points)
    special_starts, special_ends = np.searchsorted(
        byte_offsets, _find_occurrences(texts, special_tokens)
    )
    is_hard_boundary = np.zeros(len(code_points) + 1, bool)
    is_hard_boundary[
        np.concatenate(
            [np.searchsorted(byte_offsets, texts.offsets), special_starts, special_ends]
        )
    ] = True

    is_boundary = np.append(flag_changes(classes), True) | is_hard_boundary
    is_space = classes == SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
    )
    is_boundary[last_spaces] = True
    is_boundary[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True

    is_boundary[
        concat_ranges(special_starts + 1, special_ends - special_starts - 1)
    ] = False
    return byte_offsets[is_boundary]


def _find_occurrences(texts: Texts, strings: Sequence[bytes]) -> np.ndarray:
    """Return the start and end offsets of the leftmost-longest matches within each text."""
    content = texts.data.tobytes()
    offsets = texts.offsets.tolist()
    spans = []
    if any(string in content for string in strings):
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(strings, key=len, reverse=True)))
        )
        for start, end in zip(offsets, offsets[1:]):
            spans += [match.span() for match in pattern.finditer(content, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2).T
