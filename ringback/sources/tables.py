"""Published file-based tables with atomic commits.

Spark's overwrite deletes the old files before it writes the new ones, so a failed load destroys
the table. Here every load is written to a new folder and becomes visible only when a small
numbered commit file references it. Earlier loads are retained for readers still using them.
Concurrent writers are not supported.

A frequently updated table can be hash-bucketed on a set of columns. An update then reads, and
occasionally compacts, only the affected buckets.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, struct, when, xxhash64
from pyspark.sql.types import StructType

from ringback.errors import NotPublishedError, PublishError
from ringback.operators.columns import union_by_name
from ringback.operators.ranking import latest_per_key
from ringback.sources.folders import Folder

_BUCKET_COLUMN = "bucket_"
_VERSION_COLUMN = "_version"
_TOMBSTONE_COLUMN = "_removed"

_BUCKETS_PER_CORE = 2


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version: its folders, schema and last committed micro-batch id.

    ``merged`` maps each folder that contains more than one load to its load count.
    """

    version: int
    folders: list[str]
    schema_json: str
    batch_id: int | None
    buckets: int = 1
    merged: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The merged schema of all folders."""
        return StructType.fromJson(json.loads(self.schema_json))

    def holds(self, batch_id: int | None) -> bool:
        """Return whether this version already includes the given micro-batch."""
        return None not in (batch_id, self.batch_id) and batch_id <= self.batch_id


_EMPTY_COMMIT = Commit(0, [], StructType().json(), None)


class Table:
    """A versioned Parquet table whose readers see the latest committed snapshot.

    Writes given a micro-batch id are idempotent: a batch replayed after a restart is skipped.

    Args:
        bucket_by: Columns hashed to assign rows to buckets. They must be the same every time the
            table is opened. The cluster size at the first load sets the number of buckets.
        max_loads: Maximum folders per bucket. Beyond that, a load compacts the smaller ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_by: Sequence[str] = (),
        max_loads: int = 32,
    ):
        self.spark = spark
        self.path = str(path)
        self.bucket_by = list(bucket_by)
        self.max_loads = max_loads
        self._root = Folder(spark, path)

    def version(self) -> int:
        """Return the number of commits, using binary search to avoid a large directory listing."""
        upper_bound = 1
        while self._root.has(_commit_file(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._root.has(_commit_file(version)),
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._root.has(_commit_file(1))

    def folders(self) -> list[str]:
        """Return the folder paths of the current version; all other loads may be expired."""
        return [self._root.child(name) for name in self._head().folders]

    def touched_buckets(self, condition: Column | bool = True) -> Column:
        """Build an aggregate that collects matching rows' bucket ids. The table must already exist."""
        return collect_set(when(lit(condition), self._bucket(self._head().buckets)))

    def read(self, touched_by: DataFrame | list[int] | None = None) -> DataFrame:
        """Read a snapshot of the current version, unaffected by later commits.

        With ``touched_by``, the scan is pruned to the buckets of those rows' ``bucket_by`` values.
        Passing the ids from :meth:`touched_buckets` instead saves a pass over those rows.
        """
        head = self._head()
        return self._rows(head, self._folders_of(head, touched_by))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema, and return the new snapshot."""
        self._commit(rows, self._head(), _EMPTY_COMMIT)
        return self.read()

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows with schema evolution: new columns are null in existing rows."""
        head = self._head()
        if head.holds(batch_id):
            return
        folders_by_bucket = defaultdict(list)
        for folder in head.folders:
            folders_by_bucket[_parse_bucket_id(folder)].append(folder)
        full_buckets = {
            bucket
            for bucket, folders in folders_by_bucket.items()
            if len(folders) >= self.max_loads
        }
        to_compact = {
            bucket: _select_folders_to_compact(folders_by_bucket[bucket], head)
            for bucket in full_buckets
        }
        if full_buckets:
            existing = self._rows(
                head, [folder for folders in to_compact.values() for folder in folders]
            )
            fully_compacted = [
                bucket
                for bucket in full_buckets
                if to_compact[bucket] == folders_by_bucket[bucket]
            ]
            rows = self._compacted(
                union_by_name([existing, rows]),
                self._bucket(head.buckets).isin(fully_compacted),
            )
        self._commit(rows, head, head, batch_id, to_compact)

    def _compacted(self, rows: DataFrame, is_full_compaction: Column) -> DataFrame:
        return rows

    def _bucket(self, num_buckets: int) -> Column:
        return (
            pmod(xxhash64(*self.bucket_by), num_buckets) if self.bucket_by else lit(0)
        )

    def _folders_of(
        self, commit: Commit, touched_by: DataFrame | list[int] | None
    ) -> list[str]:
        if touched_by is None or not self.bucket_by:
            return commit.folders
        if isinstance(touched_by, DataFrame):
            buckets = touched_by.select(self._bucket(commit.buckets)).distinct()
            touched_by = [bucket for (bucket,) in buckets.collect()]
        bucket_ids = set(touched_by)
        return [
            folder
            for folder in commit.folders
            if _parse_bucket_id(folder) in bucket_ids
        ]

    def _rows(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        if not commit.version:
            raise NotPublishedError(f"Nothing has been published to {self.path}")
        return self._read_files(
            [self._root.child(name) for name in folders], commit.schema
        )

    def _read_files(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)

    def _write_files(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder)

    def _head(self) -> Commit:
        version = self.version()
        if not version:
            return _EMPTY_COMMIT
        return Commit(**json.loads(self._root.read_text(_commit_file(version))))

    def _write_load(self, rows: DataFrame, name: str, num_buckets: int) -> list[str]:
        """Write the rows as a new load and return its data folders, relative to the table root."""
        if not self.bucket_by:
            self._write_files(rows, self._root.child(name))
            return [name]
        load_folder = Folder(self.spark, self._root.child(name))
        bucketed = rows.withColumn(_BUCKET_COLUMN, self._bucket(num_buckets)).hint(
            "rebalance", _BUCKET_COLUMN
        )
        bucketed.write.partitionBy(_BUCKET_COLUMN).parquet(load_folder.path)
        return [
            f"{name}/{entry}"
            for entry in load_folder.names()
            if entry.startswith(_BUCKET_COLUMN)
        ]

    def _commit(
        self,
        rows: DataFrame,
        head: Commit,
        base: Commit,
        batch_id: int | None = None,
        compacted: Mapping[int, Sequence[str]] | None = None,
    ) -> None:
        """Write and commit the rows on top of ``base``, replacing its ``compacted`` folders."""
        base_schema, compacted = base.schema, compacted or {}
        new_fields = [
            column for column in rows.schema if column.name not in base_schema.names
        ]
        num_cores = self.spark.sparkContext.defaultParallelism
        num_buckets = base.buckets if base.version else _BUCKETS_PER_CORE * num_cores
        load_counts = {folder: base.merged.get(folder, 1) for folder in base.folders}
        try:
            with self._root.new_entry(f"load-{head.version + 1:06d}") as name:
                new_folders = self._write_load(rows, name, num_buckets)
            compacted_counts = {
                bucket: sum(map(load_counts.pop, folders))
                for bucket, folders in compacted.items()
            }
            load_counts |= {
                folder: 1 + compacted_counts.get(_parse_bucket_id(folder), 0)
                for folder in new_folders
            }
            commit = Commit(
                version=head.version + 1,
                folders=list(load_counts),
                schema_json=StructType([*base_schema, *new_fields]).json(),
                batch_id=head.batch_id if batch_id is None else batch_id,
                buckets=num_buckets,
                merged={
                    folder: count for folder, count in load_counts.items() if count > 1
                },
            )
            self._root.create_text(
                _commit_file(commit.version), json.dumps(asdict(commit))
            )
        except Exception as error:
            raise PublishError(f"The load of {self.path} failed") from error


class KeyedTable(Table):
    """A merge-on-read table with one row per key, whose updates write only the changed rows.

    Reads resolve each key to its row in the latest load that contains it. The ``bucket_by``
    values of a key must never change.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], **table_options
    ):
        super().__init__(spark, path, **table_options)
        self.keys = list(keys)

    def read(
        self,
        touched_by: DataFrame | list[int] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the current snapshot. ``key_filter`` may drop unwanted keys before deduplication."""
        head = self._head()
        rows = key_filter(self._rows(head, self._folders_of(head, touched_by)))
        return (
            self._newest(rows).drop(_VERSION_COLUMN, _TOMBSTONE_COLUMN)
            if _VERSION_COLUMN in rows.columns
            else rows
        )

    def upsert(
        self,
        rows: DataFrame,
        keys_to_delete: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``rows`` by key and delete ``keys_to_delete`` in a single commit."""
        version = self.version() + 1
        changes = _with_version_columns(rows, version, removed=False)
        if keys_to_delete is not None:
            tombstones = keys_to_delete.select(
                *dict.fromkeys([*self.keys, *self.bucket_by])
            )
            changes = union_by_name(
                [changes, _with_version_columns(tombstones, version, removed=True)]
            )
        self.append(changes, batch_id)

    def merge_latest(
        self, rows: DataFrame, order_by: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Upsert the latest row per key, unless the existing row is at least as recent.

        Stale and duplicate records therefore have no effect. Nulls sort before all other values.
        """
        latest = latest_per_key(rows, self.keys, order_by)
        if self.exists():
            existing = self._stored_for(latest)
            existing_order = existing.select(
                *self.keys, struct(*order_by).alias("_stored")
            )
            is_newer = col("_stored").isNull() | (struct(*order_by) > col("_stored"))
            latest = (
                latest.join(existing_order, self.keys, "left")
                .filter(is_newer)
                .select(*rows.columns)
            )
        self.upsert(latest, batch_id=batch_id)

    def accumulate(
        self, rows: DataFrame, batch_id: int | None, **aggregates: Column
    ) -> None:
        """Aggregate the rows by key together with any existing row, and upsert the result."""
        if self.exists():
            rows = rows.unionByName(self._stored_for(rows))
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        self.upsert(rows.groupBy(*self.keys).agg(*agg_exprs), batch_id=batch_id)

    def _stored_for(self, rows: DataFrame) -> DataFrame:
        return self.read(
            rows, lambda existing: existing.join(rows, self.keys, "left_semi")
        )

    def _compacted(self, rows: DataFrame, is_full_compaction: Column) -> DataFrame:
        # A tombstone must be retained while an older load may still contain its key.
        return self._newest(rows, keep_removals=~is_full_compaction)

    def _newest(
        self, rows: DataFrame, keep_removals: Column | bool = False
    ) -> DataFrame:
        # Rows written by ``replace`` have no version or tombstone flag, so they rank as the oldest.
        is_live = ~col(_TOMBSTONE_COLUMN).eqNullSafe(True)
        return latest_per_key(rows, self.keys, [_VERSION_COLUMN, is_live]).filter(
            is_live | keep_removals
        )


def _parse_bucket_id(folder: str) -> int:
    return int(folder.partition(f"/{_BUCKET_COLUMN}=")[2] or 0)


def _select_folders_to_compact(folders: list[str], commit: Commit) -> list[str]:
    """Select a bucket's newest folders, stopping at one with more loads than all newer ones combined.

    As in size-tiered compaction, large old folders are rewritten progressively less often.
    """
    start, load_count = len(folders), 1
    while start and (
        start == len(folders) or commit.merged.get(folders[start - 1], 1) <= load_count
    ):
        start -= 1
        load_count += commit.merged.get(folders[start], 1)
    return folders[start:]


def _with_version_columns(rows: DataFrame, version: int, removed: bool) -> DataFrame:
    return rows.withColumns(
        {_VERSION_COLUMN: lit(version), _TOMBSTONE_COLUMN: lit(removed)}
    )


def _commit_file(version: int) -> str:
    return f"_commit-{version:06d}.json"
