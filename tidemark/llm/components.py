"""Sets of nodes joined by links, within one task."""

from __future__ import annotations

import numpy as np


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of `a[i]` and `b[i]` in place; `label[x]` is the smallest member of the set of x."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return
        np.minimum.at(label, np.maximum(la, lb)[apart], np.minimum(la, lb)[apart])
        while not np.array_equal(up := label[label], label):
            label[:] = up
