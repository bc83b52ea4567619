"""Fast hashes of many substrings, and bounded filters of hashed keys for use in tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a key filter, 8 MB in all: nearly exact for a few million keys.  Beyond that it lets
#: more and more other keys pass, so what uses it must stay right without it.
FILTER_BITS = 1 << 26
MULTIPLIER = 6364136223846793005


def mixed(values: np.ndarray) -> np.ndarray:
    """One-to-one scrambling of unsigned 64-bit values, so that all bits depend on all others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


class SubstringHashes:
    """64-bit polynomial hashes of the substrings of a block of bytes, each in constant time."""

    def __init__(self) -> None:
        self.codes = np.random.default_rng(0).integers(1 << 62, 1 << 63, 256, np.uint64)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def load(self, data: np.ndarray) -> None:
        """Take a block of bytes; working arrays are 24 times its size."""
        if len(self.powers) <= len(data):
            for name, base in (("powers", MULTIPLIER), ("inverses", pow(MULTIPLIER, -1, 1 << 64))):
                steps = np.full(max(len(data) + 1, 1 << 19), base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


def key_filter(keys: DataFrame, key: Column) -> np.ndarray:
    """Bits of the hashed keys (64-bit numbers) that a table holds, at most 8 MB."""
    place = F.pmod(key, F.lit(FILTER_BITS)) + 1
    parts = keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    size = len(parts[0]["bits"]) if parts else 1
    bits = np.zeros((FILTER_BITS // 8 // size, size) if parts else (1, FILTER_BITS // 8), np.uint8)
    for part in parts:
        bits[part["part"] - 1] = np.frombuffer(part["bits"], np.uint8)
    return bits.ravel()


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys that the table behind a filter doesn't hold."""
    place = keys.view(np.uint64) & np.uint64(FILTER_BITS - 1)
    return bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1
