"""A versioned Parquet table with atomic partition replacement.

Overwriting a partition in place deletes the old files before the new ones are complete, and an
upsert needs those files as its input. Each commit therefore writes to a new directory and then
creates a small manifest mapping partitions to directories. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from waylake.sources import files
from waylake.sources.tables import empty_dataframe

_PARTITION_COLUMN = "part"
NULL_PARTITION = "none"

# Replaced files are retained for this many commits so that in-flight reads can finish.
KEPT_VERSIONS = 20


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    batch_id: int = -1
    folders: dict[str, str] = field(default_factory=dict)


def _read_current_manifest(spark: SparkSession, path: str) -> _Manifest:
    file_names = files.list_names(spark, f"{path}/manifests")
    if not file_names:
        return _Manifest()
    return _Manifest(
        **json.loads(files.read_text(spark, f"{path}/manifests/{file_names[-1]}"))
    )


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """List data directories the current version does not reference, for a retention job to delete.

    A path without a manifest is not a versioned table, so it yields an empty list.
    """
    manifest = _read_current_manifest(spark, path)
    folder_names = files.list_names(spark, f"{path}/data") if manifest.version else []
    return [
        f"{path}/data/{name}"
        for name in folder_names
        if name not in manifest.folders.values()
    ]


class VersionedTable:
    """A table partitioned by ``partition``, a low-cardinality expression such as a date."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: Column):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._partition = coalesce(partition.cast("string"), lit(NULL_PARTITION))
        self._last_use: dict[files.RunFolder, int] = {}

    def _manifest(self) -> _Manifest:
        return _read_current_manifest(self.spark, self.path)

    def exists(self) -> bool:
        return self._manifest().version > 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, meaning it is being replayed."""
        return batch_id <= self._manifest().batch_id

    def partitions(self) -> list[str]:
        return sorted(self._manifest().folders)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        return sorted(
            name for (name,) in rows.select(self._partition).distinct().collect()
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partitions."""
        folders = self._manifest().folders
        selected_partitions = (
            folders.keys() if partitions is None else folders.keys() & set(partitions)
        )
        paths = [
            f"{self.path}/data/{folders[name]}/{_PARTITION_COLUMN}={name}"
            for name in sorted(selected_partitions)
        ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[str] | None = None,
        batch_id: int | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Atomically replace the given partitions, or the whole table, with ``rows``.

        ``verify`` receives the written rows before the commit and can raise to abort it.
        """
        old_manifest = self._manifest()
        replaced_partitions = set(
            old_manifest.folders if partitions is None else partitions
        )
        folder = files.RunFolder(self.spark, f"{self.path}/data")
        typed_df = rows.select(
            *[col(column.name).cast(column.dataType) for column in self.schema]
        )
        output_df = typed_df.withColumn(_PARTITION_COLUMN, self._partition)
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        output_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(folder.path)
        if verify:
            verify(
                self.spark.read.schema(self.schema)
                .parquet(folder.path)
                .drop(_PARTITION_COLUMN)
            )

        retained_folders = {
            name: folder_name
            for name, folder_name in old_manifest.folders.items()
            if name not in replaced_partitions
        }
        written_partitions = [
            name.partition("=")[2] for name in files.list_names(self.spark, folder.path)
        ]
        if conflicts := sorted(retained_folders.keys() & set(written_partitions)):
            raise ValueError(
                f"Rows fall in partitions that were not to be replaced: {conflicts}"
            )
        new_manifest = _Manifest(
            old_manifest.version + 1,
            old_manifest.batch_id if batch_id is None else batch_id,
            retained_folders | dict.fromkeys(written_partitions, folder.name),
        )
        manifest_path = f"{self.path}/manifests/{new_manifest.version:012d}.json"
        files.create_text(self.spark, manifest_path, json.dumps(asdict(new_manifest)))
        self._last_use[folder] = new_manifest.version
        self._remove_own_leftovers(new_manifest, KEPT_VERSIONS)

    def upsert(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite affected partitions by applying ``merge_fn`` to their existing and new rows."""
        affected_partitions = self.partitions_of(rows) if self.exists() else []
        self.replace(
            merge_fn(self.read(affected_partitions).unionByName(rows)),
            affected_partitions,
            batch_id,
        )

    def unused_folders(self) -> list[str]:
        return unused_folders(self.spark, self.path)

    def purge(self) -> None:
        """Delete superseded directories written by this run, with no grace period for readers."""
        self._remove_own_leftovers(self._manifest(), kept_versions=0)

    def _remove_own_leftovers(self, manifest: _Manifest, kept_versions: int) -> None:
        referenced_folders = set(manifest.folders.values())
        for folder, last_used_version in list(self._last_use.items()):
            if folder.name in referenced_folders:
                self._last_use[folder] = manifest.version
            elif manifest.version - last_used_version > kept_versions:
                folder.remove()
                del self._last_use[folder]
