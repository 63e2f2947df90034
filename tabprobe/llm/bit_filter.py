"""A bit filter over 64-bit hashes whose size is fixed by its parameter, not by the data.

Every hash that was put in passes; of the others, some do. With more hashes more
pass, so an exact join has to follow, but no task ever holds more than the filter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build(hashes: DataFrame, column: str, bits: int) -> np.ndarray:
    """The filter of a long column, 2 ** bits bits as bytes; built with partial aggregates."""
    slot = F.shiftrightunsigned(column, 64 - bits)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{column}`, {64 - bits}) & 31 as int))")
    words = hashes.groupBy(F.shiftright(slot, 5).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << (bits - 5), dtype="<u4")
    out[words["at"].to_numpy()] = words["bits"].to_numpy().astype("<u4")
    return out.view(np.uint8)


def passes(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit hashes may have been put in."""
    slots = hashes >> np.uint64(64 - (len(packed) * 8 - 1).bit_length())
    return (packed[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
