"""Convert text to code point arrays and classify code points by Unicode category."""

import sys
import unicodedata
from collections.abc import Iterator
from enum import IntEnum
from functools import cache

import numpy as np

_STRETCH = 1 << 20


class CharCategory(IntEnum):
    """Groups of Unicode general categories. Values up to and including `MARK` are word characters."""

    UPPER = 0
    OTHER_LETTER = 1
    MARK = 2
    NUMBER = 3
    PUNCTUATION = 4
    SYMBOL = 5
    SPACE = 6
    CONTROL = 7


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table that maps every code point to its `CharCategory`."""
    by_major_class = {
        "L": CharCategory.OTHER_LETTER,
        "M": CharCategory.MARK,
        "N": CharCategory.NUMBER,
        "P": CharCategory.PUNCTUATION,
        "S": CharCategory.SYMBOL,
    }

    def categorize(character: str) -> CharCategory:
        if character.isspace():
            return CharCategory.SPACE
        category = unicodedata.category(character)
        return (
            CharCategory.UPPER
            if category == "Lu"
            else by_major_class.get(category[0], CharCategory.CONTROL)
        )

    return np.fromiter(map(categorize, map(chr, range(sys.maxunicode + 1))), np.uint8)


def iter_code_point_chunks(
    text: str, overlap: int = 0
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield `(code_points, length)` for each bounded-size chunk of `text`.

    Each chunk extends up to `overlap` characters into the next one. `length` excludes the overlap.
    """
    for start in range(0, len(text), _STRETCH):
        chunk = text[start : start + _STRETCH + overlap]
        yield np.frombuffer(chunk.encode("utf-32-le"), "<u4"), min(_STRETCH, len(chunk))
