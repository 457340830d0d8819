"""Vectorized Unicode character classification."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OTHER, SPACE, LETTER, NUMBER = range(4)

_WHITESPACE_PATTERN = r"[\t-\r\x85\p{Z}]"


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point, looking up only the distinct input values."""
    is_present = np.zeros(int(code_points.max(initial=0)) + 1, bool)
    is_present[code_points] = True
    unique_points = np.flatnonzero(is_present)
    characters = pa.array(map(chr, unique_points.tolist()), pa.string())
    class_masks = {
        SPACE: pc.match_substring_regex(characters, _WHITESPACE_PATTERN),
        LETTER: pc.utf8_is_alpha(characters),
        NUMBER: pc.utf8_is_numeric(characters),
    }
    classes = np.full(len(is_present), OTHER, np.uint8)
    for char_class, mask in class_masks.items():
        classes[unique_points[np.asarray(mask)]] = char_class
    return classes[code_points]
