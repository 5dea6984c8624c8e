"""Skew-aware joins between a large fact table and a lookup table of any size."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from seatkeeper.operators.combine import join_matching_nulls
from seatkeeper.operators.keys import KeyConstraint, require_unique
from seatkeeper.operators.scratch import checkpoint_with_metrics, stored
from seatkeeper.session import broadcast_limit, hot_key_threshold, shuffle_partitions

SAMPLES_PER_SALT_BUCKET = 100
# Only the hottest keys are salted; any other key has under 1 / MAX_HOT_KEYS of the rows and needs no salting.
MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table with its join `keys` and a measured upper bound on its size.

    The table is broadcast if it fits the session's broadcast threshold. Otherwise a shuffle join is used and
    hot keys are salted: their fact rows are spread across salt buckets and their lookup rows replicated to each.
    `unique` is false if the lookup may contain duplicate keys. Broadcasts are collected on the driver
    first, so a lookup rebuilt `n_versions` times in a loop divides the threshold among its versions.
    """

    rows: DataFrame
    keys: Sequence[str]
    n_bytes: int
    unique: bool = True
    n_versions: int = 1

    @classmethod
    def computed(
        cls, rows: DataFrame, keys: Sequence[str], unique: bool = True
    ) -> Self:
        """Build a lookup by checkpointing a derived table and measuring its size in the same pass."""
        table = checkpoint_with_metrics(rows)
        return cls(table.rows, keys, table.n_bytes, unique)

    @classmethod
    def stored(cls, rows: DataFrame, keys: Sequence[str], unique: bool = True) -> Self:
        """Like `computed`, but materialize to compressed Parquet, for lookups that grow with the fact table."""
        table = stored(rows)
        return cls(table.rows, keys, table.n_bytes, unique)

    @classmethod
    def checked(cls, *constraints: KeyConstraint) -> list[Self]:
        """Build lookups for many-to-one joins. Raise `IntegrityError` on any duplicate key, even an unreferenced one."""
        sizes = require_unique(*constraints)
        return [
            cls(constraint.rows, constraint.keys, sizes[constraint.name])
            for constraint in constraints
        ]

    def renamed(self, **renames: str) -> Self:
        """Return a copy of this lookup with columns renamed, including join keys."""
        return replace(
            self,
            rows=self.rows.withColumnsRenamed(renames),
            keys=[renames.get(key, key) for key in self.keys],
        )

    def attach(
        self,
        facts: DataFrame,
        how: str = "left",
        *,
        spread_by: str = "src_order",
        counted_on: DataFrame | None = None,
    ) -> DataFrame:
        """Join `facts` to this lookup with null-safe equality; `how` is 'left', 'inner', 'semi' or 'anti'.

        `spread_by` is the column hashed to derive the salt, so it should vary within a key. `counted_on` is a cheaper
        DataFrame to sample that has the same hot keys as `facts`, such as the source scan before other joins.
        """
        if self.n_bytes * self.n_versions <= broadcast_limit(facts.sparkSession):
            return join_matching_nulls(facts, broadcast(self.rows), self.keys, how)

        hot_keys = broadcast(
            self._hot_keys(facts if counted_on is None else counted_on)
        )
        facts, lookup_rows = (
            join_matching_nulls(side, hot_keys, self.keys, "left")
            for side in (facts, self.rows)
        )
        n_buckets = coalesce("_lanes", lit(1)).cast("bigint")
        salted_facts = facts.withColumn(
            "_lane", pmod(xxhash64(spread_by), n_buckets)
        ).drop("_lanes")
        replicated_lookup = lookup_rows.withColumn(
            "_lane", explode(sequence(lit(0), n_buckets - 1))
        ).drop("_lanes")
        joined = join_matching_nulls(
            salted_facts,
            replicated_lookup.hint(self._strategy(facts)),
            [*self.keys, "_lane"],
            how,
        )
        return joined.drop("_lane")

    def narrowed_to(self, facts: DataFrame, key: str) -> Self:
        """Prune a large lookup to the `key` values in `facts`, so that a small batch does not shuffle all of it."""
        if self.n_bytes <= broadcast_limit(facts.sparkSession):
            return self
        fact_keys = Lookup.computed(facts.select(key).distinct(), [key])
        return self.computed(
            fact_keys.attach(self.rows, "semi", spread_by=self.keys[-1]),
            self.keys,
            self.unique,
        )

    def flag(
        self,
        facts: DataFrame,
        flag_name: str,
        *,
        spread_by: str = "src_order",
        counted_on: DataFrame | None = None,
    ) -> DataFrame:
        """Add a boolean column `flag_name` indicating whether each row's key exists in this lookup."""
        flag_lookup = replace(
            self, rows=self.rows.select(*self.keys, lit(True).alias(flag_name))
        )
        return flag_lookup.attach(
            facts, spread_by=spread_by, counted_on=counted_on
        ).withColumn(flag_name, col(flag_name).isNotNull())

    def _strategy(self, facts: DataFrame) -> str:
        """Choose the join hint. A hash join avoids sorting the facts but cannot spill, so it needs small lookup partitions."""
        spark = facts.sparkSession
        partitions_fit = self.unique and self.n_bytes <= broadcast_limit(
            spark
        ) * shuffle_partitions(spark)
        return "shuffle_hash" if partitions_fit else "merge"

    def _hot_keys(self, facts: DataFrame) -> DataFrame:
        """Return the hot keys and their salt bucket counts, checkpointed so that both join sides see the same values.

        Key frequencies are estimated from a sample, which affects only partitioning, never the join result.
        """
        spark = facts.sparkSession
        rows_per_bucket = hot_key_threshold(spark)
        samples_per_bucket = min(SAMPLES_PER_SALT_BUCKET, rows_per_bucket)
        sampled_keys = facts.select(*self.keys).sample(
            samples_per_bucket / rows_per_bucket, seed=0
        )
        bucket_counts = sampled_keys.groupBy(*self.keys).agg(
            ceil(count("*") / samples_per_bucket).alias("_lanes")
        )
        hot_keys = (
            bucket_counts.filter(col("_lanes") > 1)
            .orderBy(desc("_lanes"))
            .limit(MAX_HOT_KEYS)
        )
        return checkpoint_with_metrics(
            hot_keys.withColumn(
                "_lanes", least("_lanes", lit(4 * shuffle_partitions(spark)))
            )
        ).rows
