"""Key salting to mitigate data skew by spreading hot keys across tasks."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class KeySalter:
    """Splits each key that exceeds a target row count into salt buckets of about that size.

    ``lookup_df`` has one row per key, with the key's row count in ``rows``, and is read several times. The target
    is half an average shuffle partition. There are therefore always fewer hot keys than twice the partition count,
    so they are safe to broadcast. The salt is stored in the ``lane`` column and is 0 for all other keys.
    """

    def __init__(self, lookup_df: DataFrame, *keys: str):
        num_partitions = int(
            lookup_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        rows_per_salt = math.ceil(
            (lookup_df.agg(F.sum("rows")).first()[0] or 1) / (2 * num_partitions)
        )
        self._keys = list(keys)
        self._table = lookup_df.withColumn(
            "lanes", F.greatest(F.ceil(F.col("rows") / rows_per_salt), F.lit(1))
        )

    def deal(self, df: DataFrame, salt_fraction: Column) -> DataFrame:
        """Add the salt column ``lane`` by binning ``salt_fraction``, a value in [0, 1), into equal-width ranges."""
        hot_keys_df = F.broadcast(
            self._table.filter("lanes > 1").select(*self._keys, "lanes")
        )
        salt = F.floor(salt_fraction * F.coalesce("lanes", F.lit(1)))
        return (
            df.join(hot_keys_df, self._keys, "left")
            .withColumn("lane", salt)
            .drop("lanes")
        )

    def copies(self) -> DataFrame:
        """Replicate each lookup row once per salt value (``lane``)."""
        return self._table.withColumn(
            "lane", F.expr("explode(sequence(0, lanes - 1))")
        ).drop("lanes", "rows")

    def attach(self, df: DataFrame, salt_fraction: Column) -> DataFrame:
        """Add the lookup columns to ``df`` with a salted left join."""
        return (
            self.deal(df, salt_fraction)
            .join(self.copies(), [*self._keys, "lane"], "left")
            .drop("lane")
        )
