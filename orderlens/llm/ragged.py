"""Arrays of ranges with different lengths, kept end to end with their bounds."""

from __future__ import annotations

import numpy as np


def gather(values: np.ndarray, bounds: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of ``values`` in the order picked, end to end, and their new bounds."""
    sizes = np.diff(bounds)[picked]
    at = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(at[-1]) + np.repeat(bounds[picked] - at[:-1], sizes)], at
