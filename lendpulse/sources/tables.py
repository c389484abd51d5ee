"""Versioned Parquet tables with atomic commits.

Spark's overwrite deletes the old files before the new ones exist, and its append exposes files one at a time.
Here each change is written to a new folder under `data/`, then committed by a manifest in `versions/` that lists
the table's folders. A job that fails mid-write leaves the previous version intact.

A table can have derived columns, which are recomputed on every write, and an upsert key. Both are stored in the
manifest, so they apply to every reader and writer. Keyed tables are merge-on-read: a partition's first folder holds
its base data and later folders are its change log. Appends only add to the log, reads apply it, and compaction
merges it into the base.

Files are never deleted; `unused_folders` lists candidates for cleanup. Concurrent writers are not supported.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from lendpulse.operators.joins import among, lookup_join
from lendpulse.operators.rows import union_by_name
from lendpulse.session import materialize
from lendpulse.sources.files import Folder
from lendpulse.sources.keys import UpsertKey
from lendpulse.sources.schemas import align_to_table_schema

Progress = Mapping[str, str | int | None]

# Placeholder that Spark uses in folder names for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Each task writes one file per partition value in its data. Above this threshold, shuffling first is cheaper.
FILES_PER_TASK = 32


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: Sequence[str] = ()
    progress: Progress = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    key: dict | None = None

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in `df`. The result is bounded by the number of output folders."""
        if not self.partition_by:
            return {""}
        partition_expr = expr(
            self.derived.get(self.partition_by, f"`{self.partition_by}`")
        )
        return {
            value or _NULL_PARTITION
            for (value,) in df.select(partition_expr.cast("string"))
            .distinct()
            .collect()
        }

    def scattered(self, appends_above: int) -> set[str]:
        """Return the partitions that are fragmented across more than `appends_above` folders."""
        return {
            name
            for name, count in Counter(
                map(_parse_partition_value, self.folders)
            ).items()
            if count > appends_above
        }

    def only(self, partitions: Collection[str]) -> "_Version":
        """Return a copy of this version pruned to the given partitions."""
        return replace(
            self,
            folders=[
                folder
                for folder in self.folders
                if _parse_partition_value(folder) in partitions
            ],
        )


def _version_file(version_number: int) -> str:
    return f"versions/{version_number:012d}.json"


def _parse_partition_value(folder: str) -> str:
    """Extract the partition value from `<write>/<column>=<value>`, or return '' for an unpartitioned table."""
    return unquote(folder.partition("/")[2].partition("=")[2])


class Table:
    """A versioned Parquet table at `path`. The optional arguments are only needed to create or overwrite it.

    `partition_by` is the partition column. `derived` maps column names to SQL expressions over the other columns,
    and files are sorted by them. With a `key`, reads return only current rows, and each key must always map to the
    same partition.

    Writes accept a `progress` mapping that is committed atomically with the data. A job can record its position
    there and check after a restart whether its last write was committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        derived: Mapping[str, str] | None = None,
        key: UpsertKey | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        layout = {
            "partition_by": partition_by,
            "derived": derived,
            "key": key and asdict(key),
        }
        self._layout = {name: value for name, value in layout.items() if value}
        self._seen = _Version(**self._layout)

    def exists(self) -> bool:
        """Return whether the table has at least one committed version."""
        return self._current().number > 0

    def progress(self) -> Progress:
        """Return the progress metadata, with the most recently committed value for each entry."""
        return self._current().progress

    def columns(self) -> list[str]:
        """Return the columns that writers supply, excluding derived columns."""
        version = self._existing()
        return [
            name
            for name in StructType.fromJson(version.schema).names
            if name not in version.derived
        ]

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later commits do not affect the returned DataFrame."""
        return self._rows(self._existing())

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions whose values occur in `df`, without listing the files of the others."""
        version = self._existing()
        return self._rows(version.only(version.partitions_of(df)))

    def overwrite(
        self, df: DataFrame, progress: Progress | None = None, regroup: bool = False
    ) -> None:
        """Replace all rows and the schema. `regroup` rebalances by the partition column first to write fewer files."""
        empty_version = replace(
            self._current(), schema=None, folders=(), **self._layout
        )
        self._write(
            empty_version,
            self._shaped(empty_version, df),
            progress,
            replacing=True,
            regroup=regroup,
        )

    def append(
        self, df: DataFrame, progress: Progress | None = None, regroup: bool = False
    ) -> None:
        """Atomically append `df`, filling missing columns with null. In a keyed table this is an upsert."""
        version = self._current()
        self._write(
            version,
            self._shaped(version, df),
            progress,
            replacing=False,
            regroup=regroup,
        )

    def replace_partitions(
        self, df: DataFrame, progress: Progress | None = None
    ) -> None:
        """Overwrite only the partitions whose values occur in `df` (dynamic partition overwrite)."""
        version = self._current()
        self._write(version, self._shaped(version, df), progress, replacing=True)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> None:
        """Rewrite the partitions affected by `changes_df` with the result of `merge_fn(existing_df, changes_df)`.

        Merged rows that belong to other partitions are appended to those partitions.
        """
        version = self._current()
        affected_partitions = version.partitions_of(changes_df)
        merged_df = merge_fn(
            (
                self._rows(version.only(affected_partitions))
                if version.number
                else changes_df.limit(0)
            ),
            changes_df,
        )
        base_version = version.only(
            set(map(_parse_partition_value, version.folders)) - affected_partitions
        )
        regroup = len(affected_partitions) > FILES_PER_TASK
        self._write(
            base_version,
            self._shaped(version, merged_df),
            progress,
            replacing=False,
            regroup=regroup,
        )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], progress: Progress | None = None
    ) -> None:
        """Upsert `df`, replacing all existing rows with a matching key. `df` must be unique on `keys`.

        If the partition column is derived, a key may move between partitions, for example when a loan's date changes,
        so the stored keys are scanned to find its old partition. Otherwise a key must always map to the same partition.
        """
        df, version = materialize(df), self._current()
        can_change_partition = (
            version.number and version.partition_by in version.derived
        )
        affected_df = among(self.read(), df, keys) if can_change_partition else df
        incoming_keys_df = df.select(*keys)
        self.merge(
            affected_df,
            lambda existing_df, _: union_by_name(
                [df, lookup_join(existing_df, incoming_keys_df, keys, "left_anti")]
            ),
            progress,
        )

    def note(self, progress: Progress) -> None:
        """Commit `progress` metadata without changing any data."""
        version = self._existing()
        self._commit(replace(version, progress={**version.progress, **progress}))

    def clear(self) -> None:
        """Truncate the table. It keeps its schema and remains readable."""
        self._commit(self._existing().only(()))

    def compact(self, appends_above: int = 64) -> None:
        """Compact partitions with more than `appends_above` folders, without changing the table's contents."""
        version = self._existing()
        if fragmented_partitions := version.scattered(appends_above):
            self._write(
                version,
                self._rows(version.only(fragmented_partitions)),
                None,
                replacing=True,
                regroup=bool(version.key),
            )

    def fold_log(self) -> None:
        """If the table is keyed, compact every partition with a change log, so reads no longer need to merge it."""
        if self.exists() and self._current().key:
            self.compact(appends_above=1)

    def unused_folders(self) -> list[str]:
        """List write folders not referenced by the current version. Active readers or writers may still use them."""
        referenced_folders = {
            folder.partition("/")[0] for folder in self._current().folders
        }
        return [
            self._folder / f"data/{name}"
            for name in self._folder.names_in("data")
            if name not in referenced_folders
        ]

    def _current(self) -> _Version:
        """Return the latest version. Manifests are listed once; later calls only probe for the next version number."""
        version_number = self._seen.number
        if not version_number:
            stems = (
                name.removesuffix(".json") for name in self._folder.names_in("versions")
            )
            version_number = max(
                (int(stem) for stem in stems if stem.isdigit()), default=0
            )
        while version_number and self._folder.exists(_version_file(version_number + 1)):
            version_number += 1
        if version_number != self._seen.number:
            self._seen = _Version(
                **json.loads(self._folder.read_text(_version_file(version_number)))
            )
        return self._seen

    def _existing(self) -> _Version:
        version = self._current()
        if not version.number:
            raise FileNotFoundError(f"there is no table at {self._folder.path}")
        return version

    def _rows(self, version: _Version) -> DataFrame:
        folders_to_merge = (
            version.only(version.scattered(1)).folders if version.key else []
        )
        passthrough_df = self._scan(
            version, set(version.folders).difference(folders_to_merge)
        )
        if not folders_to_merge:
            return passthrough_df
        base_folders = set(
            {
                _parse_partition_value(folder): folder
                for folder in reversed(folders_to_merge)
            }.values()
        )
        scans = (
            self._scan(version, folders)
            for folders in (base_folders, set(folders_to_merge) - base_folders)
        )
        return union_by_name([passthrough_df, UpsertKey(**version.key).after(*scans)])

    def _scan(self, version: _Version, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not folders:
            return align_to_table_schema(
                self._spark.range(0).select(), schema, self._folder.path
            )
        paths = [self._folder / f"data/{folder}" for folder in sorted(folders)]
        reader = self._spark.read.schema(schema).option(
            "basePath", self._folder / "data"
        )
        return reader.parquet(*paths).select(*schema.names)

    def _shaped(self, version: _Version, df: DataFrame) -> DataFrame:
        """Align `df` to the table schema, recompute derived columns and deduplicate if the table is keyed.

        Input values for derived columns are ignored.
        """
        if "key" in self._layout and json.dumps(self._layout["key"]) != json.dumps(
            version.key
        ):
            raise ValueError(
                f"the table at {self._folder.path} was begun with another key: {version.key}"
            )
        df = df.drop(*version.derived)
        if version.schema:
            df = align_to_table_schema(
                df, StructType.fromJson(version.schema), self._folder.path
            )
        if version.derived:
            df = df.withColumns(
                {name: expr(expression) for name, expression in version.derived.items()}
            )
        return UpsertKey(**version.key).current(df) if version.key else df

    def _write(
        self,
        base_version: _Version,
        df: DataFrame,
        progress: Progress | None,
        replacing: bool,
        regroup: bool = False,
    ) -> None:
        if regroup and base_version.partition_by:
            df = df.hint("rebalance", base_version.partition_by)
        if base_version.derived:
            df = df.sortWithinPartitions(*base_version.derived)
        # Hive-style partition naming lets Spark read and prune the folders of different writes in a single scan.
        write_folder = f"table_write=w{uuid.uuid4().hex}"
        partition_col = base_version.partition_by
        df.write.parquet(
            self._folder / f"data/{write_folder}", partitionBy=partition_col
        )
        new_folders = [write_folder]
        if partition_col:
            names = self._folder.names_in(f"data/{write_folder}")
            new_folders = [
                f"{write_folder}/{name}"
                for name in names
                if name.startswith(f"{partition_col}=")
            ]
        replaced_partitions = (
            set(map(_parse_partition_value, new_folders)) if replacing else set()
        )
        retained_folders = [
            folder
            for folder in base_version.folders
            if _parse_partition_value(folder) not in replaced_partitions
        ]
        merged_progress = {**base_version.progress, **(progress or {})}
        self._commit(
            replace(
                base_version,
                schema=df.schema.jsonValue(),
                folders=retained_folders + new_folders,
                progress=merged_progress,
            )
        )

    def _commit(self, pending_version: _Version) -> None:
        version = replace(pending_version, number=pending_version.number + 1)
        self._folder.create_text(
            _version_file(version.number), json.dumps(asdict(version))
        )
        self._seen = version
