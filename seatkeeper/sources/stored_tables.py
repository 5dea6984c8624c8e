"""Parquet tables written batch by batch, for jobs that update their results incrementally.

Each batch is written to a new folder and committed by creating an empty marker file that names it. As a result,
an interrupted write leaves the previous version readable, a batch ID is committed at most once, and write cost
scales with the batch rather than the table. Each table supports one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from seatkeeper.filesystem import Location
from seatkeeper.functions.columns import is_true
from seatkeeper.operators.best import deduplicate_by_preference
from seatkeeper.operators.combine import sum_by_key, join_matching_nulls
from seatkeeper.operators.lookup import Lookup
from seatkeeper.operators.scratch import checkpoint_with_metrics
from seatkeeper.operators.sieve import split_by_bloom_filter


class Commit(NamedTuple):
    """Metadata for a committed folder containing `n_rows` rows.

    `kind` is 'rows' for one batch, 'series' for the compacted changes since the base, or 'snapshot' for a new base.
    """

    batch: int
    kind: str
    n_rows: int
    folder: str

    @classmethod
    def of_marker(cls, name: str) -> "Commit":
        folder, _, n_rows = name.partition(".")
        batch, kind, _ = folder.split("-")
        return cls(int(batch), kind, int(n_rows or 0), folder)


class BatchTable:
    """An append-only table with exactly-once batch writes."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._markers: set[str] = set()

    def commits(self, before: int | None = None) -> list[Commit]:
        """Return the commits in order, optionally limited to batch IDs below `before`."""
        folder = Location(self.spark, f"{self.path}/commits")
        # Markers are append-only, so comparing counts is enough to detect a stale cache.
        if folder.n_entries() != len(self._markers):
            self._markers = set(folder.entry_names())
        commits = sorted(map(Commit.of_marker, self._markers))
        return [commit for commit in commits if before is None or commit.batch < before]

    def append(self, rows: DataFrame, batch: int, kind: str = "rows") -> None:
        """Append a batch idempotently. Replaying a batch ID, e.g. after a stream restart, adds nothing."""
        if any(
            (commit.batch, commit.kind) == (batch, kind) for commit in self.commits()
        ):
            # A stateful stream commits its state only when the batch is consumed.
            rows.write.format("noop").mode("append").save()
            return
        folder = f"{batch:010d}-{kind}-{uuid4().hex}"
        observation = Observation()
        observed_df = rows.select(*self.schema.names).observe(
            observation, count("*").alias("n_rows")
        )
        observed_df.write.parquet(f"{self.path}/batches/{folder}")
        marker = f"{folder}.{observation.get['n_rows']}"
        Location(self.spark, f"{self.path}/commits/{marker}").create()
        self._markers = self._markers | {marker}

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the given commits, or all commits by default."""
        folders = (
            commit.folder for commit in (self.commits() if commits is None else commits)
        )
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/batches/{name}" for name in folders)
        )


class Arrivals(NamedTuple):
    """A materialized batch, with a range predicate on its first key column for Parquet data skipping."""

    lookup: Lookup
    in_range: Column

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "Arrivals":
        key = col(keys[0])
        table = checkpoint_with_metrics(
            rows, low=F.min(key), high=F.max(key), n_null=count_if(key.isNull())
        )
        min_key, max_key, n_null = map(table.totals.get, ("low", "high", "n_null"))
        in_range = key.between(min_key, max_key) | (key.isNull() & (n_null > 0))
        return cls(Lookup(table.rows, keys, table.n_bytes), in_range)

    @property
    def rows(self) -> DataFrame:
        return self.lookup.rows

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the `rows` whose key is in this batch. For a small batch, they are filtered during the scan."""
        key_lookup = replace(self.lookup, rows=self.rows.select(*self.lookup.keys))
        return key_lookup.attach(
            rows.filter(self.in_range), "semi", spread_by=rows.columns[0]
        )


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a key-sorted base plus batches of changes.

    Changes are compacted once they reach `compact_after` folders, which keeps reads fast. They are merged into the
    base only once they reach half its row count, so small batches avoid the cost of a full table rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = 20,
    ):
        self.keys = list(keys)
        self.columns = schema.names
        self._compact_after = compact_after
        metadata_fields = [
            StructField("_batch", LongType()),
            StructField("_deleted", BooleanType()),
        ]
        self._batches = BatchTable(
            spark, path, StructType(schema.fields + metadata_fields)
        )

    def is_new(self, before: int | None = None) -> bool:
        """Return whether the table has no commits, optionally considering only batch IDs below `before`."""
        return not self._batches.commits(before)

    def read(
        self, before: int | None = None, only: Arrivals | None = None
    ) -> DataFrame:
        """Read the current state, or the state prior to batch `before`, optionally filtered to the keys in `only`."""
        commits = self._needed(before)
        df = self._versions(commits[:1], only)
        if len(commits) > 1:
            changes = self._versions(commits[1:], only)
            n_changes = sum(commit.n_rows for commit in commits[1:])
            unmatched = df.limit(0)
            if only is None and 2 * n_changes < commits[0].n_rows:
                df, unmatched = split_by_bloom_filter(df, changes, self.keys, n_changes)
            unchanged = join_matching_nulls(
                df, changes.select(*self.keys), self.keys, "anti"
            ).unionByName(unmatched)
            df = unchanged.unionByName(
                self._latest(changes) if len(commits) > 2 else changes
            )
        return df.filter(~col("_deleted")).select(*self.columns)

    def upsert(
        self,
        rows: DataFrame,
        batch: int | None = None,
        delete_where: Column | None = None,
        *,
        sort: bool = True,
    ) -> None:
        """Upsert `rows`, which must be unique by key. Rows matching `delete_where` delete their key instead.

        `sort` orders each file by key, which is only worthwhile if later reads filter by key.
        """
        if batch is None:
            batch = max(
                (commit.batch + 1 for commit in self._batches.commits()), default=0
            )
        changes = _with_change_metadata(rows, batch, delete_where)
        self._batches.append(
            changes.sortWithinPartitions(*self.keys) if sort else changes, batch
        )
        base_commit, *change_commits = self._needed()
        if len(change_commits) >= self._compact_after:
            if (
                2 * sum(commit.n_rows for commit in change_commits)
                >= base_commit.n_rows
            ):
                kind = "snapshot"
                compacted = _with_change_metadata(self.read(), batch, None)
            else:
                kind = "series"
                compacted = self._latest(self._batches.read(change_commits))
            self._batches.append(compacted.orderBy(*self.keys), batch, kind)

    def improvements(
        self, rows: DataFrame, preference: Column, batch: int | None = None
    ) -> DataFrame:
        """Return the `rows` that are new or outrank their key's row before `batch`, adding that row as `held`."""
        if self.is_new(batch):
            return rows.withColumn("held", when(lit(False), struct(*self.columns)))
        incoming = Arrivals.of(rows, self.keys)
        prior = self.read(batch, incoming).select(
            *self.keys, struct("*").alias("held"), preference.alias("_merit")
        )
        candidates = join_matching_nulls(incoming.rows, prior, self.keys, "left")
        return candidates.filter(~is_true(col("_merit") >= preference)).drop("_merit")

    def add(
        self, counts: DataFrame, batch: int, delete_where: Column | None = None
    ) -> None:
        """Add `counts`, which must be unique by key, to the totals stored before `batch`."""
        if not self.is_new(batch):
            incoming = Arrivals.of(counts, self.keys)
            counts = sum_by_key([incoming.rows, self.read(batch, incoming)], self.keys)
        self.upsert(counts, batch, delete_where)

    def _versions(self, commits: Sequence[Commit], only: Arrivals | None) -> DataFrame:
        df = self._batches.read(commits)
        return df if only is None else only.matching(df)

    def _latest(self, changes: DataFrame) -> DataFrame:
        value_columns = [name for name in changes.columns if name not in self.keys]
        return deduplicate_by_preference(
            changes, self.keys, col("_batch"), value_columns
        )

    def _needed(self, before: int | None = None) -> list[Commit]:
        """Return the base commit, followed by the commits containing the changes since."""
        active = []
        for commit in self._batches.commits(before):
            active = [
                *{"rows": active, "series": active[:1], "snapshot": []}[commit.kind],
                commit,
            ]
        return active


def _with_change_metadata(
    rows: DataFrame, batch: int, delete_where: Column | None
) -> DataFrame:
    is_deleted = lit(False) if delete_where is None else delete_where.eqNullSafe(True)
    return rows.withColumns(
        {"_batch": lit(batch).cast("bigint"), "_deleted": is_deleted}
    )
