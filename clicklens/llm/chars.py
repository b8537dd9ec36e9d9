"""Texts as arrays of folded code points."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np

SPACE = 32


@cache
def folds() -> np.ndarray:
    """For every code point its lower-case form; white space becomes a space."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for c in range(sys.maxunicode + 1):
        low = chr(c).lower()
        if chr(c).isspace():
            table[c] = SPACE
        elif len(low) == 1:
            table[c] = ord(low)
    return table


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


def code_points(text: str) -> np.ndarray:
    """The text's code points, in order."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
