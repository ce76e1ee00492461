"""A bitmap of fixed size that tells which keys may occur in another table.

It spares a shuffle most rows without a partner. A set bit proves nothing, so the
exact join still follows; the larger the table, the fewer rows are spared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 20


def slot_of(*keys: str | Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS)).cast("int")


def used_slots(table: DataFrame, *keys: str) -> np.ndarray:
    """The packed bitmap of all keys of ``table``; at most ``SLOTS`` numbers reach the driver."""
    bits = np.zeros(SLOTS, dtype=bool)
    bits[table.select(slot_of(*keys).alias("slot")).distinct().toPandas()["slot"].to_numpy(dtype=np.int64)] = True
    return np.packbits(bits)


def may_occur(bitmap: np.ndarray, *keys: str | Column) -> Column:
    """Whether a row's keys share a slot with one of the table's keys."""
    slot = slot_of(*keys)
    byte = F.substring(F.lit(bytes(bitmap)), F.shiftright(slot, 3) + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), 7 - slot.bitwiseAND(7)) == 1
