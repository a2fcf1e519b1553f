"""Performance settings read from the session config. They affect work distribution, never results or models."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Setting(NamedTuple):
    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return this setting's value in the SparkSession of ``df``."""
        value = int(df.sparkSession.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, got {value}")
        return value


# A join key with more rows than this is salted across multiple tasks.
ROWS_PER_SALT = Setting("spark.fairstars.rowsPerSalt", 50_000)

# Overlap joins treat items with more members than this as frequent and avoid them when generating candidate pairs.
FREQUENT_ITEM_THRESHOLD = Setting("spark.fairstars.crowdedItem", 512)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
