"""Balanced, stable placement of rows on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size. The shards
take turns, and each claims the next free slot of its order, so all shards hold the same number
of slots give or take one. When a shard is added or leaves, few other slots change hands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard (its index) of each slot; `size` is a prime well above the number of shards."""
    if not 0 < len(shards) <= size:
        raise ValueError("there must be at least one shard and at most one for each slot")
    if len(set(shards)) < len(shards):
        raise ValueError("shard names must differ")
    if size < 2 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        orders.append([int.from_bytes(digest[:8], "little") % size, int.from_bytes(digest[8:16], "little") % (size - 1) + 1])
    slots, free = [-1] * size, size
    while True:
        for shard, order in enumerate(orders):
            while slots[order[0]] >= 0:
                order[0] = (order[0] + order[1]) % size
            slots[order[0]] = shard
            free -= 1
            if not free:
                return slots


def place_on_shards(rows: DataFrame, shards: Sequence[str], key: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """Add `slot` and `shard` (the shard's name) to each row, without a shuffle.

    The slot is the key's hash modulo the table size, so equal keys share a shard and many keys
    spread evenly however they are distributed. Rows with a null key share one slot. The table is
    broadcast; its size is fixed by `size`. Existing columns of these two names are replaced.
    """
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(lookup_table(shards, size))], "slot int, shard string")
    slots = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(size)).cast("int"))
    return slots.join(F.broadcast(table), "slot").select(*slots.columns, "shard")
