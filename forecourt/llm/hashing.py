"""Vectorised substring hashing for byte arrays."""

import numpy as np

DEFAULT_HASH_BASE = 0x9E3779B97F4A7C15

# The multipliers and shifts of the SplitMix64 finaliser.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_POWER_STRIDE = 1024


class PrefixHashes:
    """Polynomial hashes (mod 2**64) of all prefixes of ``data``, for hashing any substring in constant time."""

    def __init__(self, data: np.ndarray, base: int = DEFAULT_HASH_BASE):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_powers(base, len(data)) * data, out=self._sums[1:])
        self._inverse_powers = _powers(pow(base, -1, 1 << 64), len(data) + 1)

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the hash of each ``data[start:stop]``. Equal substrings hash equally regardless of position."""
        return (self._sums[stops] - self._sums[starts]) * self._inverse_powers[starts]

    def of_windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` bytes, in order."""
        return (self._sums[length:] - self._sums[:-length]) * self._inverse_powers[
            :-length
        ]


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values, so that each output bit depends on every input bit."""
    for shift, multiplier in _MIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def hash_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to ``2 ** bits`` buckets."""
    return (mix(hashes) >> np.uint64(64 - bits)).view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    low_powers = np.uint64(base) ** np.arange(_POWER_STRIDE, dtype=np.uint64)
    stride_powers = np.uint64(base) ** np.arange(
        0, count, _POWER_STRIDE, dtype=np.uint64
    )
    return np.outer(stride_powers, low_powers).ravel()[:count]
