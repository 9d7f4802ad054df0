"""A bit filter of fixed size over a set of 64-bit keys.

It thins out rows before a shuffle: every row whose key is in the set passes,
and some others do, which the caller must be ready for. The filter's size does
not depend on the number of keys; a full one merely passes more rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bit_filter(keys: DataFrame, key: Column, log2_bits: int = 26) -> np.ndarray:
    """The set bits of all values of ``key`` as 2^(log2_bits - 6) words, merged on the executors."""
    at = key.bitwiseAND(F.lit((1 << log2_bits) - 1))
    words = (keys.where(key.isNotNull())
             .select(F.shiftright(at, 6).alias("word"),
                     F.call_function("shiftleft", F.lit(1).cast("long"),
                                     at.bitwiseAND(F.lit(63)).cast("int")).alias("bits"))
             .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
    out = np.zeros(1 << (log2_bits - 6), np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint64)


def maybe_in(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the filter's set; never False for one that is."""
    at = keys.view(np.uint64) & np.uint64(len(words) * 64 - 1)
    return (words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
