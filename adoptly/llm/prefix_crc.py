"""CRC-32 of any stretch of a buffer from two running CRCs.

A CRC is linear over GF(2): appending bytes to a string shifts its CRC by a
fixed linear map and adds what the new bytes give alone. So the CRC of a
stretch is the running CRC at its end, with the one at its start, shifted by
the stretch's length, cancelled out.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

POLYNOMIAL = 0xEDB88320
_BLOCK = 256
_ONES = np.uint32(0xFFFFFFFF)


def _step_table() -> np.ndarray:
    """What one more zero byte makes of each value of the lowest byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(POLYNOMIAL), table >> 1)
    return table


_STEP = _step_table()


@lru_cache(maxsize=None)
def _shift_tables(level: int) -> np.ndarray:
    """Shifts by 0 to 255 times ``256 ** level`` zero bytes, for every value of each of the four bytes."""
    tables = np.empty((256, 4, 256), dtype=np.uint32)
    tables[0] = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for times in range(1, 256):
        last = tables[times - 1]
        tables[times] = _STEP[last & 255] ^ (last >> 8) if level == 0 else shift(shift(last, 255 << 8 * (level - 1)), 1 << 8 * (level - 1))
    return tables.reshape(-1)


def shift(crc: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    """The linear part of ``crc`` after ``n_bytes`` more zero bytes."""
    n_bytes = np.asarray(n_bytes, dtype=np.int64)
    level = 0
    while level == 0 or (n_bytes >> 8 * level).any():
        tables, base = _shift_tables(level), (n_bytes >> 8 * level & 255) << 10
        crc = (tables[base + (crc & 255)] ^ tables[base + 256 + (crc >> 8 & 255)]
               ^ tables[base + 512 + (crc >> 16 & 255)] ^ tables[base + 768 + (crc >> 24)])
        level += 1
    return crc


class RunningCrc:
    """The CRC of every prefix of ``data``, scanned once.

    All blocks of the buffer are scanned side by side; the state that each
    inherits from those before it is added up over the blocks.
    """

    def __init__(self, data: np.ndarray):
        blocks = len(data) // _BLOCK + 1
        columns = np.zeros(blocks * _BLOCK, dtype=np.uint8)
        columns[:len(data)] = data
        columns = np.ascontiguousarray(columns.reshape(blocks, _BLOCK).T)
        self._states = np.empty((_BLOCK + 1, blocks), dtype=np.uint32)
        state = np.zeros(blocks, dtype=np.uint32)
        state[0] = _ONES
        self._states[0] = state
        for place in range(_BLOCK):
            state = _STEP[(state ^ columns[place]) & 255] ^ (state >> 8)
            self._states[place + 1] = state
        before, span = state, 1
        while span < blocks:
            reached = before.copy()
            reached[span:] ^= shift(before[:-span], span * _BLOCK)
            before, span = reached, 2 * span
        self._inherited = np.r_[np.uint32(0), before[:-1]]

    def at(self, places: np.ndarray) -> np.ndarray:
        """The CRC of the first ``places`` bytes."""
        block, inside = np.divmod(places, _BLOCK)
        return self._states[inside, block] ^ shift(self._inherited[block], inside) ^ _ONES


def stretch_crc(at_start: np.ndarray, at_end: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """The CRC of stretches of ``n_bytes`` between two running CRCs."""
    return at_end ^ shift(at_start, n_bytes)
