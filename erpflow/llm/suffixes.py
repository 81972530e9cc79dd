"""Sort many suffixes of a byte string at once, comparing them by hashes.

Prefix polynomial hashes give the hash of any substring in constant time. A
binary search over them finds how far two suffixes agree, so a comparison takes
the logarithm of their length. A mergesort orders the suffixes; each of its
passes places all of them together with array operations. The same hashes serve for reading
backwards, from a place towards the begin.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

# A power is the product of one entry from each of two small tables, so no table is as long as the data.
_STEP_BITS = 12
_STEP = 1 << _STEP_BITS


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _tables(base: int, n_steps: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers below ``_STEP``, and those of whole steps; their number is rounded up so that few tables are built."""
    return _powers(base, _STEP), _powers(pow(base, _STEP, 1 << 64), 1 << max(8, n_steps.bit_length()))


class HashedBytes:
    """A byte string with prefix hashes, which take eight bytes for each byte of it.

    Hashes are taken modulo 2**64. Strings made to collide exist, so users check
    the matches that they rely on byte by byte.
    """

    def __init__(self, data: np.ndarray):
        steps = -(-len(data) // _STEP)
        self.data = data
        self._inverse, self._inverse_steps = _tables(_BASE_INVERSE, steps)
        powers, step_powers = _tables(_BASE, steps)
        self._sums = np.zeros(steps * _STEP + 1, np.uint64)
        terms = self._sums[1:]
        # Bytes count from 1, so that runs of zeros of different lengths differ.
        terms[: len(data)] = data
        terms[: len(data)] += np.uint64(1)
        by_step = terms.reshape(steps, _STEP)
        by_step *= powers
        by_step *= step_powers[:steps, None]
        np.cumsum(terms, out=terms)

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """The hash of each substring."""
        sums = self._sums[starts + lengths] - self._sums[starts]
        return sums * self._inverse[starts & (_STEP - 1)] * self._inverse_steps[starts >> _STEP_BITS]

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, *, backwards: bool = False) -> np.ndarray:
        """How many bytes agree from ``a`` and from ``b`` on, or before them, at most ``most``."""
        low, high = np.zeros(len(a), np.int64), most.astype(np.int64)
        while len(a) and (low < high).any():
            middle = (low + high + 1) >> 1
            back = middle if backwards else 0
            equal = self.hashes(a - back, middle) == self.hashes(b - back, middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low

    def before(
        self, a: np.ndarray, length_a: np.ndarray, b: np.ndarray, length_b: np.ndarray, ties: np.ndarray, backwards: bool
    ) -> np.ndarray:
        """Whether each suffix ``a`` sorts before ``b``; equal ones as ``ties`` says. A prefix comes first."""
        most = np.minimum(length_a, length_b)
        agree = self.common(a, b, most, backwards=backwards)
        next_a, next_b = (a - agree - 1, b - agree - 1) if backwards else (a + agree, b + agree)
        last = len(self.data) - 1
        byte_a, byte_b = self.data[next_a.clip(0, last)], self.data[next_b.clip(0, last)]
        return np.where(agree == most, np.where(length_a == length_b, ties, length_a < length_b), byte_a < byte_b)

    def sort(self, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray, *, backwards: bool = False) -> np.ndarray:
        """The order that sorts the suffixes within each group; ``groups`` are ascending numbers.

        A suffix has ``lengths`` bytes from its start on, or before it if read ``backwards``.
        """
        order = np.arange(len(starts))
        first = np.searchsorted(groups, groups, "left")
        size = np.searchsorted(groups, groups, "right") - first
        width = 1
        while len(size) and width < size.max():
            at = np.flatnonzero(size > width)
            rank = at - first[at]
            run = rank // width
            left = (run & 1) == 0
            # The other run of the pair, and how many of its suffixes come before this one.
            begin = np.minimum((run ^ 1) * width, size[at])
            low, high = begin.copy(), np.minimum(begin + width, size[at])
            own = order[at]
            while (open_ := low < high).any():
                k = np.flatnonzero(open_)
                middle = (low[k] + high[k]) >> 1
                other, mine = order[first[at[k]] + middle], own[k]
                goes_first = self.before(starts[other], lengths[other], starts[mine], lengths[mine], ~left[k], backwards)
                low[k], high[k] = np.where(goes_first, middle + 1, low[k]), np.where(goes_first, high[k], middle)
            merged = order.copy()
            merged[first[at] + (run & ~1) * width + rank % width + (low - begin)] = own
            order, width = merged, 2 * width
        return order
