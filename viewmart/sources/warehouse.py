"""A versioned warehouse of immutable Parquet directories, tracked by numbered release manifests.

A job stages new directories in a draft, then publishes the draft as the next release with a single
atomic rename. Readers are pinned to a release, so they see either all of a job's changes or none,
and a failed job needs no rollback. Unchanged directories are shared between releases.
"""

from __future__ import annotations

import bisect
import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, struct

from viewmart.operators.merge import merge_matching_rows
from viewmart.schemas import Table
from viewmart.session import run_concurrently
from viewmart.sources.filesystem import Folder, escape_glob
from viewmart.sources.scratch import cached

# The only partition of a table that has no ``split_by`` or still references external files.
DEFAULT_PARTITION = "all"

# Appends compact any partition with at least this many directories, to keep query planning fast.
MAX_FOLDERS = 32

_DATA_PREFIX = "data/"
_PARTITION_COLUMN = "stored_part"

# Maps each partition of a table to its data directories.
PartitionPaths = dict[str, list[str]]


class PublishConflict(RuntimeError):
    """A concurrent job published a conflicting change. Rerun the job to build on that change."""


class Warehouse:
    """A versioned warehouse rooted at a storage location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    def latest(self) -> int:
        """Return the latest release number, or 0 if there are no releases.

        Release numbers are contiguous, so an exponential search needs O(log n) existence checks.
        """

        def is_unpublished(version: int) -> bool:
            return not self.folder.exists(_release_folder(version))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unpublished
        )

    def current(self) -> Release:
        """Return the latest release. Its reads are isolated from later releases."""
        latest_version = self.latest()
        if not latest_version:
            raise FileNotFoundError(f"no warehouse at {self.folder.location}")
        return self.release(latest_version)

    def release(self, version: int) -> Release:
        """Load a release by number. Release 0 is the empty initial state."""
        manifest = self._contents(_release_folder(version)) if version else {}
        return Release(self, version, **manifest)

    def draft(self, empty: bool = False) -> Draft:
        """Start a draft of the next release, based on the current one unless ``empty`` is set."""
        latest_version = self.latest()
        manifest = (
            self._contents(_release_folder(latest_version))
            if latest_version and not empty
            else {}
        )
        return Draft(self, latest_version + 1, **manifest)

    def saved_draft(self, name: str) -> Draft | None:
        """Load a saved draft. Return None if it is missing or a release was published since."""
        version = self.latest() + 1
        draft_dir = _draft_folder(version, name)
        return (
            Draft(self, version, **self._contents(draft_dir))
            if self.folder.exists(draft_dir)
            else None
        )

    def publish_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a single table in a new release and return the published table."""
        draft = self.draft()
        draft.replace(name, df)
        return draft.publish().read(name)

    def expired_folders(self, keep: int) -> list[str]:
        """List directories used only by releases older than the last ``keep``, for manual cleanup.

        Directories written by in-progress drafts and external files are never included.
        """
        if keep < 1:
            raise ValueError("the current release must be kept")
        release_dirs = [
            self.release(version).own_folders()
            for version in range(1, self.latest() + 1)
        ]
        expired_dirs = (
            set().union(*release_dirs[:-keep]).difference(*release_dirs[-keep:])
        )
        return sorted(map(self.folder.path, expired_dirs))

    def _contents(self, folder: str) -> dict:
        return json.loads(self.folder.read_text(f"{folder}/contents.json"))


@dataclass
class Release:
    """A consistent version of all tables in the warehouse.

    Attributes:
        parts: the data directories of each partition, by table name.
        schemas: the most recently written schema, by table name.
        notes: job metadata committed with the tables, such as which batches have been loaded.
        generation: an ID that changes on warehouse reset, invalidating streaming checkpoints.
    """

    warehouse: Warehouse
    number: int
    parts: dict[str, PartitionPaths] = field(default_factory=dict)
    schemas: dict[str, dict[str, str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    generation: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def read(
        self, table: Table | str, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a table or selected partitions. A declared table that was never written is empty."""
        if isinstance(table, str):
            table = Table(table, self.schemas[table])
        return self._read_paths(table, self.paths(table, partitions))

    def paths(self, table: Table, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the data paths of a table or of selected partitions."""
        partition_paths = self.parts_of(table)
        return [
            self.warehouse.folder.path(folder) if _is_managed_path(folder) else folder
            for partition in (
                partition_paths if partitions is None else sorted(set(partitions))
            )
            for folder in partition_paths.get(partition, [])
        ]

    def own_folders(self) -> set[str]:
        """Return the warehouse-managed directories that this release references."""
        referenced_dirs = (
            folder
            for partitions in self.parts.values()
            for folder in chain(*partitions.values())
        )
        return set(filter(_is_managed_path, referenced_dirs))

    def parts_of(self, table: Table) -> PartitionPaths:
        return self.parts.get(table.name, {})

    def is_split(self, table: Table) -> bool:
        return any(partition != DEFAULT_PARTITION for partition in self.parts_of(table))

    def parts_holding(self, table: Table, df: DataFrame) -> set[str]:
        """Return the partitions that ``df`` maps to. They are time-based, so few are collected."""
        if not self.is_split(table):
            return {DEFAULT_PARTITION}
        partition_values = (
            df.select(expr(table.split_by).cast("string")).distinct().collect()
        )
        return {DEFAULT_PARTITION, *(value for (value,) in partition_values)}

    def parts_changed_since(self, base_release: Release, table: Table) -> set[str]:
        """Return the partitions written or dropped since ``base_release``."""
        old = base_release.parts_of(table)
        new = self.parts_of(table)
        return {
            partition
            for partition in old.keys() | new.keys()
            if old.get(partition) != new.get(partition)
        }

    def _read_paths(self, table: Table, paths: list[str]) -> DataFrame:
        if paths:
            return self.spark.read.schema(table.ddl).parquet(*map(escape_glob, paths))
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{name}`"
            for name, dtype in table.columns.items()
        ]
        return self.spark.range(1).selectExpr(*null_exprs).limit(0)


class Draft(Release):
    """An uncommitted release, visible only to its job. Different tables may be written in parallel."""

    def base(self) -> Release:
        """Return the release that this draft is based on."""
        return self.warehouse.release(self.number - 1)

    def borrow(self, table: Table, paths: list[str]) -> None:
        """Shallow-clone a table from external files. The data is copied on the first write."""
        self.schemas[table.name] = table.columns
        self.parts[table.name] = {
            DEFAULT_PARTITION: [Folder(self.spark, path).location for path in paths]
        }

    def replace(self, table: Table | str, df: DataFrame) -> None:
        """Overwrite a whole table. If only a name is given, the schema is taken from ``df``."""
        table = _resolve_table(table, df)
        self.parts[table.name] = self._write_as_declared(table, df)

    def put(self, table: Table | str, df: DataFrame, partition: str | Column) -> None:
        """Overwrite one named partition, or every partition that an expression maps ``df`` to.

        The data is not shuffled, so it should span few partitions or already be clustered by them.
        """
        table = _resolve_table(table, df)
        if isinstance(partition, str):
            written_partitions = {partition: [self._write(table, df)]}
        else:
            written_partitions = self._write_parts(
                table, df.withColumn(_PARTITION_COLUMN, partition)
            )
        self.parts[table.name] = self.parts_of(table) | written_partitions

    def drop(self, name: str) -> None:
        """Drop a table from this release if it exists."""
        self.parts.pop(name, None)
        self.schemas.pop(name, None)

    def drop_parts(self, table: Table, partitions: Iterable[str]) -> None:
        """Drop partitions from this release, retaining their files for readers of earlier ones."""
        for partition in partitions:
            self.parts_of(table).pop(partition, None)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return only the appended rows, read back from storage."""
        write = partial(self._write_as_declared, table, df)
        appended, _ = run_concurrently(
            self.spark, write, partial(self._consolidate, table)
        )
        existing = self.parts_of(table)
        updated = {
            partition: existing.get(partition, []) + folders
            for partition, folders in appended.items()
        }
        self.parts[table.name] = existing | updated
        paths = [
            self.warehouse.folder.path(folder) for folder in chain(*appended.values())
        ]
        return self._read_paths(table, paths)

    def merge(
        self,
        table: Table,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert via ``merge_fn(existing_df, updates_df)``, which must handle keys independently.

        For a partitioned table, only partitions that contain or receive an incoming primary key
        are rewritten.
        """
        if not self.is_split(table):
            self.replace(table, merge_fn(self.read(table), updates_df))
            return
        with cached(updates_df) as cached_df:
            affected_partitions = self._parts_touched(table, cached_df)
            merged_df = merge_matching_rows(
                self.read(table, affected_partitions), cached_df, table.key, merge_fn
            )
            written_partitions = self._write_as_declared(table, merged_df)
        self.drop_parts(table, affected_partitions)
        self.parts[table.name] |= written_partitions

    def save(self, name: str) -> None:
        """Checkpoint this draft so that ``Warehouse.saved_draft`` can restore it after a failure."""
        self._store_as(_draft_folder(self.number, name))

    def publish(self) -> Release:
        """Commit this draft as the current release, rebasing onto non-conflicting commits."""
        while not self._store_as(_release_folder(self.number)):
            base = self.base()
            concurrent_release = self.warehouse.release(self.number)
            if concurrent_release.generation != self.generation:
                raise PublishConflict(
                    "the warehouse was created or reset while this job ran"
                )
            self.parts = _three_way_merge(
                base.parts, self.parts, concurrent_release.parts
            )
            self.schemas = _three_way_merge(
                base.schemas, self.schemas, concurrent_release.schemas
            )
            self.notes = _three_way_merge(
                base.notes, self.notes, concurrent_release.notes
            )
            self.number += 1
        return self.warehouse.release(self.number)

    def _store_as(self, target_dir: str) -> bool:
        """Try to commit the manifest to ``target_dir``. Return False if it is already taken.

        The manifest is staged in a directory because a directory rename never overwrites a
        non-empty destination.
        """
        folder = self.warehouse.folder
        if folder.exists(target_dir):
            return False
        manifest_fields = ("parts", "schemas", "notes", "generation")
        manifest_json = json.dumps(
            {name: getattr(self, name) for name in manifest_fields}, indent=1
        )
        staging_dir = f"{target_dir.partition('/')[0]}/pending-{uuid.uuid4().hex}"
        folder.write_text(f"{staging_dir}/contents.json", manifest_json)
        folder.rename(staging_dir, target_dir)
        return folder.read_text(f"{target_dir}/contents.json") == manifest_json

    def _parts_touched(self, table: Table, df: DataFrame) -> set[str]:
        """Return the partitions that ``df`` maps to, plus any others containing one of its keys.

        Only those other partitions are scanned, with a key range filter to skip row groups.
        """
        leading_key = col(table.key[0])
        partition_col = struct(expr(table.split_by).cast("string"))
        min_key, max_key, partition_values = df.agg(
            F.min(leading_key), F.max(leading_key), collect_set(partition_col)
        ).first()
        target_partitions = {value for (value,) in partition_values}
        other_df = self.read(table, self.parts_of(table).keys() - target_partitions)
        matched_df = other_df.filter(leading_key.between(min_key, max_key)).join(
            df, list(table.key), "left_semi"
        )
        return target_partitions | self.parts_holding(table, matched_df)

    def _consolidate(self, table: Table) -> None:
        """Compact each fragmented or externally stored partition into one managed directory."""
        for partition, folders in self.parts_of(table).items():
            if len(folders) >= MAX_FOLDERS or not all(map(_is_managed_path, folders)):
                self.put(table, self.read(table, [partition]), partition)

    def _write_as_declared(self, table: Table, df: DataFrame) -> PartitionPaths:
        if table.split_by is None:
            return {DEFAULT_PARTITION: [self._write(table, df)]}
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, expr(table.split_by)).hint(
            "rebalance", _PARTITION_COLUMN
        )
        return self._write_parts(table, rebalanced_df)

    def _write_parts(self, table: Table, df: DataFrame) -> PartitionPaths:
        output_dir = self._write(table, df, _PARTITION_COLUMN)
        partition_dirs = self.warehouse.folder.names(
            f"{output_dir}/{_PARTITION_COLUMN}=*"
        )
        return {
            name.partition("=")[2]: [f"{output_dir}/{name}"] for name in partition_dirs
        }

    def _write(self, table: Table, df: DataFrame, *partition_by: str) -> str:
        output_dir = f"{_DATA_PREFIX}{table.name}/{uuid.uuid4().hex}"
        cast_exprs = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in table.columns.items()
        )
        writer = df.selectExpr(*cast_exprs, *partition_by).write.partitionBy(
            *partition_by
        )
        writer.parquet(self.warehouse.folder.path(output_dir))
        self.schemas[table.name] = table.columns
        return output_dir


def _three_way_merge(base: dict, ours: dict, theirs: dict) -> dict:
    """Apply our changes on top of ``theirs``. Raise ``PublishConflict`` if both changed a key."""

    def get_changed_keys(entries: dict) -> set[str]:
        modified_keys = {
            name for name in entries.keys() & base.keys() if entries[name] != base[name]
        }
        return modified_keys | (entries.keys() ^ base.keys())

    our_changes = get_changed_keys(ours)
    if conflicts := sorted(our_changes & get_changed_keys(theirs)):
        raise PublishConflict(f"another job changed {', '.join(conflicts)} first")
    their_entries = {
        name: entry for name, entry in theirs.items() if name not in our_changes
    }
    return their_entries | {
        name: entry for name, entry in ours.items() if name in our_changes
    }


def _resolve_table(table: Table | str, df: DataFrame) -> Table:
    return Table(table, dict(df.dtypes)) if isinstance(table, str) else table


def _is_managed_path(folder: str) -> bool:
    return folder.startswith(_DATA_PREFIX)


def _release_folder(version: int) -> str:
    return f"releases/{version:010d}"


def _draft_folder(version: int, name: str) -> str:
    return f"drafts/{version:010d}-{uuid.uuid5(uuid.NAMESPACE_URL, name).hex}"
