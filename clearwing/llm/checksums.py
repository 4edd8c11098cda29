"""CRC-32C checksums of many byte strings at once.

A checksum is a linear function of the bytes. Each string is therefore cut into rows of 64 bytes, whose
checksums are table lookups, and neighbours are then joined in pairs until each string has one value.
"""

from __future__ import annotations

import numpy as np

ROW = 64
POLYNOMIAL = 0x82F63B78  # of CRC-32C, lowest power first


def _applied(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A linear function of 32-bit values, given by one table for each of their bytes."""
    return (tables[0][values & 255] ^ tables[1][values >> np.uint32(8) & 255]
            ^ tables[2][values >> np.uint32(16) & 255] ^ tables[3][values >> np.uint32(24)])


def _byte_tables() -> np.ndarray:
    """For each place in a row and each byte value there, the row's checksum if all other bytes are zero."""
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = values >> np.uint32(1) ^ (values & np.uint32(1)) * np.uint32(POLYNOMIAL)
    places = [values]
    for _ in range(ROW - 1):
        places.append(places[-1] >> np.uint32(8) ^ values[places[-1] & 255])
    return np.stack(places[::-1])


_PLACES = _byte_tables()
#: What a checksum becomes when a row of zero bytes follows.
_ZERO_ROW = _PLACES[:4]


def crc32c(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Checksum of ``data[starts[k]:ends[k]]`` for each k."""
    sizes = ends - starts
    rows = np.maximum(-(-sizes // ROW), 1)
    # Zeros before a string don't matter, as its first four bytes carry the initial value.
    end = np.cumsum(rows) * ROW
    flat = np.zeros(int(rows.sum()) * ROW, np.uint8)
    begin = end - sizes
    for to, size, start in zip(begin.tolist(), sizes.tolist(), starts.tolist()):
        flat[to:to + size] = data[start:start + size]
    for k in range(4):
        flat[begin[sizes > k] + k] ^= 255
    sums = np.zeros(len(flat) // ROW, np.uint32)
    for table, column in zip(_PLACES, np.ascontiguousarray(flat.reshape(-1, ROW).T)):
        sums ^= table.take(column.astype(np.intp))
    shift = _ZERO_ROW
    while len(sums) > len(rows):
        # Where the number of rows is odd, the first one has no left neighbour.
        place = np.arange(len(sums)) - np.repeat(np.cumsum(rows) - rows - rows % 2, rows)
        pairs = (rows + 1) // 2
        to = np.repeat(np.cumsum(pairs) - pairs, rows) + place // 2
        left = place % 2 == 0
        joined = np.zeros(int(pairs.sum()), np.uint32)
        joined[to[left]] = _applied(shift, sums[left])
        joined[to[~left]] ^= sums[~left]
        sums, rows, shift = joined, pairs, np.stack([_applied(shift, table) for table in shift])
    # Of the initial value a string of less than four bytes leaves a part.
    return ~(sums ^ (np.uint64(0xFFFFFFFF) >> (8 * np.minimum(sizes, 4)).astype(np.uint64)).astype(np.uint32))


def masked(sums: np.ndarray) -> np.ndarray:
    """Checksums as record files store them: turned by 15 bits and moved, so that they may be part of other checked data."""
    return (sums >> np.uint32(15) | sums << np.uint32(17)) + np.uint32(0xA282EAD8)
