"""A Parquet table with atomic commits, so readers never see a partial write."""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from backthen.functions.columns import column, union_all
from backthen.operators.skew import filter_by_ids
from backthen.stores.location import Location, ManagedFolder

# Data folders created by this process, keyed by table path. Cleanup only ever deletes these.
_made: dict[str, list[ManagedFolder]] = defaultdict(list)


@dataclass(frozen=True)
class _Commit:
    number: int
    schema: dict[str, Any]
    n_partitions: int
    key: list[str]
    # Maps each non-empty partition to its base folder, followed by its patch folders.
    folders: dict[str, list[str]]
    facts: dict[str, Any]

    @property
    def stored_schema(self) -> StructType:
        """File schema for data rows and tombstones (`_is_key`) that mask earlier revisions."""
        return (
            StructType.fromJson(self.schema)
            .add("_is_key", "boolean")
            .add("_revision", "long")
        )

    @property
    def partition(self) -> Column:
        if self.n_partitions == 1:
            return lit(0)
        entity_id = col("id").cast(self.stored_schema["id"].dataType)
        return pmod(xxhash64(entity_id), lit(self.n_partitions))


class StoredTable:
    """A single-writer, merge-on-read table that stores each partition as a base plus patches.

    Each write adds a folder under `data/`, then commits by adding a manifest under `commits/` that
    lists the active folders. A failure before the commit leaves the table unchanged. Metadata such
    as job progress can be passed as *facts*, which are committed atomically with the data.

    A table with an `id` column can be hash-partitioned on it; the first commit fixes the number of
    `partitions`. An upsert writes only a patch with its own rows. A partition with more than
    `max_patches` patches is compacted into a new base without rewriting the other partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_patches: int = 16, partitions: int = 1
    ):
        self.spark = spark
        self.path = path
        self.max_patches = max_patches
        self._n_commits = len(Location(spark, f"{path}/commits").names())
        self._made = _made[Location(spark, path).qualified()]
        self.partitions = self._latest().n_partitions if self._n_commits else partitions

    @classmethod
    def create(cls, rows: DataFrame, path: str, partitions: int = 1) -> "StoredTable":
        """Open the table at `path`, initialising it with `rows` if it does not exist."""
        table = cls(rows.sparkSession, path, partitions=partitions)
        if not table.exists():
            table.replace(rows)
        return table

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest() is not None

    def revision(self) -> int:
        """Return the zero-based number of the latest commit."""
        return self._require_latest().number

    def facts(self) -> dict[str, Any]:
        """Return the accumulated commit metadata, with the latest value for each key."""
        commit = self._latest()
        return commit.facts if commit else {}

    def is_patched(self) -> bool:
        """Return whether an upsert has been applied since the last full rewrite."""
        return bool(self._require_latest().key)

    def read(self) -> DataFrame:
        """Read the latest revision. Later commits don't affect the returned DataFrame."""
        commit = self._require_latest()
        return self._rows(commit, commit.folders)

    def read_ids(self, ids: DataFrame) -> DataFrame:
        """Read the rows for the given `id` values, scanning only the partitions they hash to."""
        commit = self._require_latest()
        partition_dirs = {
            f"_part={n}" for (n,) in ids.select(commit.partition).distinct().collect()
        }
        return filter_by_ids(
            self._rows(commit, partition_dirs & commit.folders.keys()), ids
        )

    def replace(self, rows: DataFrame, **facts: Any) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        latest = self._latest()
        revision, previous_facts = (
            (latest.number + 1, latest.facts) if latest else (0, {})
        )
        schema = rows.schema.toNullable().jsonValue()
        empty_commit = _Commit(
            revision, schema, self.partitions, [], {}, previous_facts | facts
        )
        self._commit(self._write(empty_commit, rows))

    def upsert(self, keys: DataFrame, rows: DataFrame, **facts: Any) -> None:
        """Delete the rows that match `keys` on all of its columns, then insert `rows`.

        All patches must use the same key columns and are partitioned by `id`. Changing the key
        columns, or omitting `id` from them in a partitioned table, triggers a full rewrite.
        """
        latest, key_cols = self._latest(), keys.columns
        if latest is None:
            self.replace(rows, **facts)
            return
        schema = StructType.fromJson(latest.schema)
        if sorted(rows.columns) != sorted(schema.names):
            raise ValueError(
                f"the table has columns {schema.names}, not {rows.columns}"
            )
        if latest.key not in ([], key_cols) or (
            latest.n_partitions > 1 and "id" not in key_cols
        ):
            unmatched_df = self.read().join(keys, key_cols, "left_anti")
            self.replace(unmatched_df.unionByName(rows).to(schema), **facts)
            return

        commit = replace(
            latest, number=latest.number + 1, key=key_cols, facts=latest.facts | facts
        )
        commit = self._write(
            commit, union_all([rows, keys.withColumn("_is_key", lit(True))])
        )
        max_folders = self.max_patches + 1
        retained = {
            part: names
            for part, names in commit.folders.items()
            if len(names) <= max_folders
        }
        if to_compact := commit.folders.keys() - retained.keys():
            commit = self._write(
                replace(commit, folders=retained), self._rows(commit, to_compact)
            )
        self._commit(commit)

    def record(self, **facts: Any) -> None:
        """Write a metadata-only commit with the given facts."""
        latest = self._require_latest()
        self._commit(
            replace(latest, number=latest.number + 1, facts=latest.facts | facts)
        )

    def drop_superseded(self) -> list[str]:
        """Delete folders written by this process that the latest commit does not reference.

        This invalidates DataFrames read before the latest commit. Unreferenced folders from
        earlier runs are left for the storage owner to clean up; their paths are returned.
        """
        active = {
            name for names in self._require_latest().folders.values() for name in names
        }
        for folder in self._made:
            if folder.name not in active:
                folder.remove()
        self._made[:] = [folder for folder in self._made if folder.name in active]
        existing = Location(self.spark, f"{self.path}/data").names()
        return [f"{self.path}/data/{name}" for name in existing if name not in active]

    def _rows(self, commit: _Commit, parts: Iterable[str]) -> DataFrame:
        def scan(start: int) -> DataFrame:
            subdirs = [
                f"{name}/{part}"
                for part in parts
                for name in commit.folders[part][start:]
            ]
            paths = (f"{self.path}/data/{subdir}" for subdir in subdirs)
            return self.spark.read.schema(commit.stored_schema).parquet(*paths)

        rows = scan(0).filter("_is_key IS NULL")
        if any(len(commit.folders[part]) > 1 for part in parts):
            key_cols = (column(name).alias(f"_key_{name}") for name in commit.key)
            tombstones = (
                scan(1)
                .filter("_is_key")
                .select(col("_revision").alias("_cleared"), *key_cols)
            )
            key_matches = [
                column(name) == column(f"_key_{name}") for name in commit.key
            ]
            rows = rows.join(
                tombstones, [*key_matches, expr("_revision < _cleared")], "left_anti"
            )
        return rows.drop("_is_key", "_revision")

    def _write(self, commit: _Commit, rows: DataFrame) -> _Commit:
        """Write `rows` to a new folder and return a commit listing it for each written partition."""
        folder = ManagedFolder(self.spark, f"{self.path}/data", "rows")
        self._made.append(folder)
        output_df = rows.withColumn("_revision", lit(commit.number)).to(
            commit.stored_schema
        )
        output_df = output_df.withColumn("_part", commit.partition)
        if commit.n_partitions > 1:
            output_df = output_df.hint("rebalance", "_part")
        output_df.write.partitionBy("_part").parquet(folder.path)
        parts = (
            name
            for name in Location(self.spark, folder.path).names()
            if "_part=" in name
        )
        updated_folders = {
            part: [*commit.folders.get(part, []), folder.name] for part in parts
        }
        return replace(commit, folders=commit.folders | updated_folders)

    def _commit(self, commit: _Commit) -> None:
        staged_manifest = Location(
            self.spark, f"{self.path}/drafts/{uuid.uuid4().hex}.json"
        )
        staged_manifest.write_text(json.dumps(asdict(commit)))
        staged_manifest.move_to(self._commit_path(commit.number))

    def _commit_path(self, revision: int) -> str:
        return f"{self.path}/commits/{revision:012d}.json"

    def _latest(self) -> _Commit | None:
        # Commit numbers are contiguous, so a long-running stream can avoid relisting the folder.
        while Location(self.spark, self._commit_path(self._n_commits)).exists():
            self._n_commits += 1
        if not self._n_commits:
            return None
        commit_json = Location(
            self.spark, self._commit_path(self._n_commits - 1)
        ).read_text()
        return _Commit(**json.loads(commit_json))

    def _require_latest(self) -> _Commit:
        commit = self._latest()
        if commit is None:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        return commit
