"""Blocked Bloom filters over 64-bit hashes, made by Spark and probed with numpy.

Every key sets a few bits of one 64-bit block, so a probe touches memory once.
Spark folds the keys into blocks; only the finished blocks pass through the
driver, and their number has a fixed limit whatever the number of keys.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartrank.session import ship_by_value

ship_by_value(__name__)

BITS_PER_KEY = 20
MAX_BLOCKS = 1 << 22  # 32 MB
_PROBES = 5  # bits that a key sets


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks_for(keys: int) -> int:
    """How many blocks hold so many keys with few false positives, within the limit."""
    return max(1, min(MAX_BLOCKS, -(-keys * BITS_PER_KEY // 64)))


def make_filters(hashes: DataFrame, keys: dict[int, int]) -> dict[int, np.ndarray]:
    """The blocks of one filter for each value of ``part`` in ``hashes`` (part int, hash long).

    ``keys`` has about how many keys each part holds.  More keys than a filter is
    made for give more false positives, never a missed key.
    """
    filters = {part: np.zeros(blocks_for(n), dtype=np.uint64) for part, n in keys.items()}
    if not filters:
        return filters
    blocks = F.create_map(*(F.lit(x) for part, made in filters.items() for x in (part, len(made))))[F.col("part")]
    bits = " | ".join(f"shiftleft(1L, int(shiftrightunsigned(hash, {6 * i}) & 63))" for i in range(_PROBES))
    made = hashes.select("part", (F.shiftrightunsigned("hash", 34) % blocks).alias("block"), F.expr(bits).alias("bits"))
    made = made.groupBy("part", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    parts, block, bits = (made.column(c).to_numpy() for c in ("part", "block", "bits"))
    for part, filled in filters.items():
        own = parts == part
        filled[block[own]] = bits[own].view(np.uint64)
    return filters


def may_hold(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of the unsigned ``hashes`` may be among the keys; False is certain."""
    block = blocks[((hashes >> np.uint64(34)) % np.uint64(len(blocks))).astype(np.int64)]
    found = np.ones(hashes.shape, dtype=np.uint64)
    for i in range(_PROBES):
        found &= block >> ((hashes >> np.uint64(6 * i)) & np.uint64(63))
    return found.astype(bool)
