"""Elias-Fano coding: sorted numbers in near-minimal space that can still be read one by one."""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<qQQB")
# Every so many numbers, the place of one's high part is kept, so that a look-up scans little.
SAMPLED = 64


def packed(values: np.ndarray) -> bytes:
    """Code of ascending int64 ``values``, repeats allowed.

    Of each number's distance to the first one, the low bits are stored as they
    are. The rest counts up slowly, so it is stored as a string of bits: a zero
    for each step up and a one for each number. With n numbers up to u apart,
    this takes about 2 + log2(u / n) bits a number.
    """
    n = len(values)
    if not n:
        return HEADER.pack(0, 0, 0, 0)
    apart = values.astype(np.int64).view(np.uint64) - np.uint64(int(values[0]) & (1 << 64) - 1)
    width = max((int(apart[-1]) // n).bit_length() - 1, 0)
    ones = (apart >> np.uint64(width)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1, np.uint8)
    high[ones] = 1
    low = (apart[:, None] >> np.arange(width, dtype=np.uint64)).astype(np.uint8) & 1
    return (HEADER.pack(int(values[0]), n, len(high), width) + np.packbits(high, bitorder="little").tobytes()
            + np.packbits(low, bitorder="little").tobytes() + ones[::SAMPLED].astype("<u4").tobytes())


class SortedNumbers:
    """The numbers behind a code of ``packed``: ``numbers[i]`` reads one, ``all()`` unpacks them together."""

    def __init__(self, code):
        self.first, self.size, n_high, self.width = HEADER.unpack_from(code)
        ends = np.cumsum([HEADER.size, (n_high + 7) // 8, (self.size * self.width + 7) // 8])
        data = np.frombuffer(code, np.uint8)
        self.high, self.low = data[ends[0]:ends[1]], data[ends[1]:ends[2]]
        self.samples = np.frombuffer(code, "<u4", -(-self.size // SAMPLED), int(ends[2]))

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.size:
            raise IndexError(i)
        sample, more = divmod(i, SAMPLED)
        start = int(self.samples[sample])
        end = int(self.samples[sample + 1]) + 1 if sample + 1 < len(self.samples) else 8 * len(self.high)
        bits = np.unpackbits(self.high[start // 8:(end + 7) // 8], bitorder="little")[start % 8:]
        steps = start + int(np.flatnonzero(bits)[more]) - i
        at = i * self.width
        raw = int.from_bytes(self.low[at // 8:(at + self.width + 7) // 8].tobytes(), "little")
        return self.first + (steps << self.width | raw >> at % 8 & (1 << self.width) - 1)

    def all(self) -> np.ndarray:
        steps = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.size)
        bits = np.unpackbits(self.low, count=self.size * self.width, bitorder="little").reshape(self.size, self.width)
        apart = steps.astype(np.uint64) << np.uint64(self.width)
        for place in range(self.width):
            apart |= bits[:, place].astype(np.uint64) << np.uint64(place)
        return (apart + np.uint64(self.first & (1 << 64) - 1)).view(np.int64)
