"""Sharding by weighted rendezvous hashing, using only built-in Spark functions.

Each (key, shard) pair is hashed to a score, and the key goes to the lowest-scoring shard (Thaler
and Ravishankar, 1998; weights as in Schindelhauer and Schomaker, 2005). A score does not depend on
the other shards, so adding, removing or reweighting a shard only moves rows to or from that shard.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotally.llm.frames import join_lookup, unused_column_name
from aerotally.llm.scratch import materialize
from aerotally.operators.salting import find_hot_keys

# Rows are numbered in 2**12 blocks per shard, so that no task sorts a whole shard.
BLOCK_BITS = 12
FRACTION_BITS = 52


def equal_weights(n_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``n_shards - 1``."""
    return dict.fromkeys(range(n_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard for ``key``. Keys are distributed in proportion to shard weights.

    Keys are hashed as strings, so widening their type does not move any rows. Null is treated as a
    regular key.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be at least one shard, and weights must be positive."
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(key.cast("string"), shard), 64 - FRACTION_BITS
        )
        uniform = (bits + 0.5) / 2.0**FRACTION_BITS
        return F.struct((-F.log(uniform) / weight).alias("wait"), shard.alias("shard"))

    weight_array = F.lit([float(weight) for weight in weights.values()])
    return F.array_min(F.zip_with(F.lit(list(weights)), weight_array, score_shard))[
        "shard"
    ]


def assign_shards(
    df: DataFrame, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key, giving a deterministic pseudorandom order. Rows with
    duplicate or null keys share a shard and get distinct slots in an unspecified order. Existing
    ``shard`` and ``slot`` columns are replaced. Empty input produces empty output.
    """
    position_name = unused_column_name(df)
    position = F.col(position_name)
    positioned = _with_shard_position(df, position_name, F.col(key), weights)
    block_keys = {field: position[field] for field in ("shard", "block", "salt")}

    shard_window = Window.partitionBy("shard").orderBy("block", "salt")
    block_sizes = positioned.groupBy(
        *[value.alias(field) for field, value in block_keys.items()]
    ).count()
    offsets = block_sizes.select(
        *block_keys, (F.sum("count").over(shard_window) - F.col("count")).alias("slot")
    )
    block_window = Window.partitionBy(*block_keys.values()).orderBy(
        position["order"], key
    )
    slot = F.col("slot") + F.row_number().over(block_window) - 1
    with_offsets = join_lookup(
        positioned.withColumn("shard", position["shard"]), offsets, block_keys
    )
    return with_offsets.withColumn("slot", slot).drop(position_name)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet folder, partitioned by shard.

    A large shard spans several files. Reading them in filename order yields its rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _with_shard_position(
    df: DataFrame, output_col: str, key: Column, weights: Mapping[int, float]
) -> DataFrame:
    """Add the struct ``output_col`` with each row's shard, block, salt and sort key."""
    key_hash = F.xxhash64(key.cast("string"))

    def build_position(salt: Column) -> Column:
        return F.struct(
            shard_for_key(key, weights).alias("shard"),
            F.shiftright(key_hash, 64 - BLOCK_BITS).alias("block"),
            salt.alias("salt"),
            key_hash.alias("order"),
        )

    hot_keys = find_hot_keys(
        df.select(key_hash.alias("order")), "order"
    ).withColumnRenamed("salts", output_col)
    if hot_keys.isEmpty():
        return df.withColumn(output_col, build_position(F.lit(0)))
    # Duplicate rows differ only by position, so the salt is nondeterministic. Materialize it so that
    # all readers see the same values.
    salt = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.coalesce(output_col, F.lit(1))
    )
    salted = join_lookup(df, F.broadcast(hot_keys), {"order": key_hash})
    return materialize(salted.withColumn(output_col, build_position(salt)))
