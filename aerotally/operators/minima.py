"""Per-key minimums for high-cardinality, nearly unique keys."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.operators.salting import find_hot_keys

ROWS_PER_TASK = 500_000
SAMPLE_FRACTION = 0.001


def min_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key`` with the minimum non-null value of each other column.

    A plain aggregate buffers all keys of a file split, and then of a coalesced shuffle partition.
    Both are sized in compressed bytes, so narrow rows put many millions of keys in one task. To
    avoid this, the input is first repartitioned based on its row count. Only the few hot keys are
    pre-aggregated before the shuffle. ``df`` is scanned more than once.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, math.ceil(df.count() / ROWS_PER_TASK))
    min_exprs = [F.min(name).alias(name) for name in df.columns if name != key]
    is_hot = _is_hot_key(df, key)
    non_hot_mins = (
        df.filter(~is_hot).repartition(num_partitions, key).groupBy(key).agg(*min_exprs)
    )
    return non_hot_mins.union(df.filter(is_hot).groupBy(key).agg(*min_exprs))


def _is_hot_key(df: DataFrame, key: str) -> Column:
    """Build a predicate for keys that are hot in a sample. It compares hashes, so is never null."""
    key_hash = F.xxhash64(key)
    sample = df.sample(SAMPLE_FRACTION, seed=0).select(key_hash.alias("hashed"))
    return key_hash.isin(
        [row.hashed for row in find_hot_keys(sample, "hashed").collect()]
    )
