"""A bounded-size Bloom filter, built with Spark and probed with NumPy arrays on executors.

It has no false negatives, and exceeding its capacity only raises the false positive rate, so it is suitable for
prefiltering rows before an exact join.
"""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CELLS = 2**22
# A hash's low bits select a 64-bit cell. The six bits at each of these offsets select a bit within that cell.
_BIT_SHIFTS = (34, 40, 46, 52, 58)


def broadcast_bloom_filter(hashes: DataFrame, expected_items: int) -> Broadcast:
    """Build and broadcast a filter sized for ``expected_items``. ``hashes`` must be one column of well-mixed longs."""
    cells = np.zeros(min(1 << (4 * expected_items).bit_length(), MAX_CELLS), np.int64)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(value, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    nonzero_cells = (
        hashes.toDF("value")
        .groupBy(F.col("value").bitwiseAND(len(cells) - 1))
        .agg(F.bit_or(bitmask))
        .toArrow()
    )
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(cells)


def might_contain(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the signed 64-bit ``hashes`` that may be in the filter."""
    cell_values = cells[hashes & len(cells) - 1]
    is_candidate = cell_values != 0
    bitmasks = np.bitwise_or.reduce(
        1 << (hashes[is_candidate] >> np.array(_BIT_SHIFTS)[:, None] & 63)
    )
    is_candidate[is_candidate] = cell_values[is_candidate] & bitmasks == bitmasks
    return is_candidate
