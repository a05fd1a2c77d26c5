"""Helpers for ranges of flat arrays."""

from __future__ import annotations

import numpy as np


def gather(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``flat[start[i]:start[i] + size[i]]`` for each i, one after the other."""
    ends = np.cumsum(size)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)]
