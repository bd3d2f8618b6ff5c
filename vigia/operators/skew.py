"""Hot key detection and salting for skewed data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from vigia.session import get_shuffle_partitions

SALT_COLUMN = "_salt"

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20


@dataclass(frozen=True)
class HotKeys:
    """The values of `keys` that each have more rows than an average shuffle partition.

    Hot keys only select between two equivalent execution strategies, so neither sampling error
    nor hash collisions can change a result.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    partitions: int

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys from a sample. There are always fewer than shuffle partitions."""
        num_partitions = get_shuffle_partitions(df.sparkSession)
        sample = df.select(xxhash64(*keys).alias("hash")).sample(
            _SAMPLE_FRACTION, seed=0
        )
        top_counts = dict(
            sample.rollup("hash")
            .count()
            .orderBy(desc("count"))
            .take(num_partitions + 1)
        )
        threshold = max(top_counts.pop(None, 0) / num_partitions, _MIN_SAMPLED_ROWS)
        hashes = sorted(
            key_hash for key_hash, count in top_counts.items() if count > threshold
        )
        return cls(tuple(keys), tuple(hashes), num_partitions)

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def holds(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return xxhash64(*self.keys).isin(*self.hashes)

    def spread(self, df: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across the join partitions.

        The salt is based on the input partition ID. Unlike a row hash, it separates exact
        duplicates; unlike a random number, it is stable across task retries. A hash of the
        `also_by` columns is added for fan-out joins, where even one input partition is too large.
        """
        hash_offset = F.hash(*also_by).cast("long") if also_by else 0
        bucket = pmod(spark_partition_id() + hash_offset, lit(self.partitions)).cast(
            "int"
        )
        salt = when(self.holds(), bucket).otherwise(0)
        return df.withColumn(SALT_COLUMN, salt)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once per salt value, to join with the output of `spread`."""
        max_salt = when(self.holds(), self.partitions - 1).otherwise(0)
        return df.withColumn(SALT_COLUMN, explode(sequence(lit(0), max_salt)))
