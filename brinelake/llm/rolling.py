"""Hashes of every fixed-length byte string of a text, computed at once with numpy.

A text's strings of 32 bytes are hashed from four unaligned 8-byte words, and
longer ones by combining the hashes of shorter ones, so no step loops over bytes.
Equal strings get equal hashes wherever they stand.
"""

from __future__ import annotations

import numpy as np

_WORD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
_SHIFT = np.uint64(29)
SHORT = 32
LONG = 128


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, in place."""
    x ^= x >> _SHIFT
    x *= _WORD[1]
    x ^= x >> np.uint64(32)
    return x


def short_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 32 bytes from each position; `data` is a uint8 array of 32 bytes or more."""
    n = len(data) - SHORT + 1
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    out = words[:n] * _WORD[0]
    for i in (1, 2, 3):
        out ^= out >> _SHIFT
        out += words[8 * i : 8 * i + n]
        out *= _WORD[i]
    return mixed(out)


def long_hashes(short: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hash of the 128 bytes from each position in `at`, out of the hashes of 32 bytes."""
    out = short[at] * _WORD[2]
    for i in (1, 2, 3):
        out += short[at + SHORT * i]
        out = mixed(out * _WORD[i])
    return out


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each `width` neighbours: len(values) - width + 1 results."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:n] = values
    rows = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])
