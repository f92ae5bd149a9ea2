"""Hot key detection for salting where adaptive execution cannot handle skew, such as windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Salt buckets hash to arbitrary tasks, so several per task are needed to balance the load.
SHARES_PER_TASK = 4


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that exceed one salt bucket, with the number of buckets needed in ``salts``.

    There are fewer hot keys than buckets regardless of table size, so they are safe to broadcast.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_bucket = max(df.count() / (shuffle_partitions * SHARES_PER_TASK), 1)
    salt_counts = df.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_bucket).alias("salts")
    )
    return salt_counts.filter(F.col("salts") > 1)
