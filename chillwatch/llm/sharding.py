"""Place rows on shards through a fixed lookup table.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns, each claiming the free slot it likes best, until
the table is full. A key belongs to the shard that owns slot ``hash(key) mod
size``: shards get equal shares to within one slot, and adding or removing one
moves few other keys.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Prime number of slots; at least a hundred times the shards keeps shares within one percent.
SLOTS = 65_537


def _number(text: str) -> int:
    return int.from_bytes(hashlib.sha256(text.encode()).digest()[:8], "big")


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the position of its shard in ``shards`` (distinct names; ``slots`` is prime)."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and no more than slots")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"slots must be a prime number, not {slots}")
    at = [_number(f"offset {s}") % slots for s in shards]
    step = [_number(f"step {s}") % (slots - 1) + 1 for s in shards]  # prime size: every step visits all slots
    table, free = [-1] * slots, slots
    while free:
        for k in range(len(shards)):
            while table[at[k]] >= 0:
                at[k] = (at[k] + step[k]) % slots
            table[at[k]] = k
            free -= 1
            if not free:
                break
    return table


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The filled table as rows (slot, shard)."""
    rows = [(slot, shards[k]) for slot, k in enumerate(fill_table(shards, slots))]
    return spark.createDataFrame(rows, "slot int, shard string")


def place(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard`` by the value of column ``key``.

    The table has ``slots`` rows whatever the data, so it is broadcast and no
    row is shuffled. Equal keys share a shard, null is a key like any other;
    input columns named slot or shard are replaced.
    """
    text = F.coalesce(F.concat(F.lit("="), F.col(f"`{key}`").cast("string")), F.lit(""))
    slot = F.pmod(F.xxhash64(text), F.lit(slots)).cast("int")
    keep = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("slot", "shard")]
    table = lookup_table(rows.sparkSession, shards, slots)
    keyed = rows.select(*keep, slot.alias("slot"))
    return keyed.join(F.broadcast(table), "slot").select(*keep, "slot", "shard")


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write placed rows as one folder per shard, each of ``files_per_shard`` files of about equal size."""
    n = placed.select("shard").distinct().count() * files_per_shard
    spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`").cast("string") for c in placed.columns]), F.lit(files_per_shard))
    placed.repartition(max(1, n), "shard", spread).write.partitionBy("shard").parquet(path)
