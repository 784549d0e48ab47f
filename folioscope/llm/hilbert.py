"""Places on a Hilbert curve: neighbours on the curve are neighbours in space."""

import numpy as np


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The curve index of each row of ``cells``, whose columns hold numbers of ``bits`` bits.

    Uses Skilling's transform ("Programming the Hilbert curve", 2004).  Columns
    times bits may be 63 at most.
    """
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            high = (x[i] >> bit & 1) == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            if i:
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | axis >> bit & 1
    return index
