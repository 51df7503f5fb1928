"""Assign rows to shards using Maglev consistent hashing (Eisenbud et al., 2016).

The lookup table depends only on the number of shards, never on the data. Slot counts per shard differ by at most
one, and adding a shard moves few rows beyond those assigned to the new shard.
"""

import hashlib
import math
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

N_SHARDS = 128
TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2_000_000


def build_maglev_table(n_shards: int, size: int = TABLE_SIZE) -> list[int]:
    """Build the slot-to-shard lookup table. Shards claim their next preferred free slot in round-robin order.

    Each shard's preference list is defined by a start offset and a fixed stride. Because ``size`` is prime, the
    list covers every slot.
    """
    if not 1 <= n_shards <= size <= MAX_TABLE_SIZE:
        raise ValueError(
            f"need 1 <= shards <= table size <= {MAX_TABLE_SIZE:,}, not {n_shards} and {size}"
        )
    if size < 2 or any(
        size % divisor == 0 for divisor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"the table size must be prime, and {size} is not")
    next_slots = [_hash_shard("start", shard) % size for shard in range(n_shards)]
    strides = [_hash_shard("step", shard) % (size - 1) + 1 for shard in range(n_shards)]
    slot_to_shard: dict[int, int] = {}
    for shard in islice(cycle(range(n_shards)), size):
        while next_slots[shard] in slot_to_shard:
            next_slots[shard] = (next_slots[shard] + strides[shard]) % size
        slot_to_shard[next_slots[shard]] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def assign_shards(
    df: DataFrame, n_shards: int = N_SHARDS, key: str = "doc_id", size: int = TABLE_SIZE
) -> DataFrame:
    """Add the key's hash ``slot`` and the corresponding ``shard``, using a broadcast join to avoid a shuffle.

    Existing columns with the same names are overwritten. Only the key is read, so null, empty and long texts have no
    effect. Equal keys map to the same shard regardless of integer width, and all null keys map to one shard. Empty
    input produces empty output.
    """
    shard_ids = F.split(
        F.lit(",".join(map(str, build_maglev_table(n_shards, size)))), ","
    ).cast("array<int>")
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(shard_ids).alias("slot", "shard")
    )
    is_integer_key = isinstance(df.select(key).schema[0].dataType, IntegralType)
    key_hash = F.xxhash64(F.col(key).cast("long") if is_integer_key else key)
    slotted_df = df.withColumn("slot", F.pmod(key_hash, F.lit(size)).cast("int")).drop(
        "shard"
    )
    return slotted_df.join(
        F.broadcast(lookup_df), slotted_df["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def repartition_by_shard(sharded_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition by shard and sort by slot for a pseudo-random row order. Oversized shards are split across tasks."""
    return sharded_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot", key
    )


def write_shards(
    df: DataFrame, path: str, n_shards: int = N_SHARDS, key: str = "doc_id"
) -> None:
    """Write the rows as Parquet, partitioned into ``shard=N`` directories. ``path`` must not already exist."""
    repartition_by_shard(assign_shards(df, n_shards, key), key).write.partitionBy(
        "shard"
    ).parquet(path)


def _hash_shard(salt: str, shard: int) -> int:
    return int.from_bytes(hashlib.sha256(f"{salt} {shard}".encode()).digest()[:8])
