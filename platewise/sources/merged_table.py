"""A Parquet table that applies each load exactly once.

Plain Parquet has no MERGE, so each load is merged with existing rows into a new directory. A
numbered commit file in ``_log`` then lists the directories that make up the table. Readers see the
previous version until that file exists, so a job can fail at any point and safely retry the load.

To limit write amplification from small loads, large older directories are compacted only once an
equal volume of newer data has accumulated. Until then, the few remaining directories are merged on
read. A table supports one writer at a time, and data files are never overwritten.
"""

import bisect
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from platewise.sources.files import Folder

# Directories up to this size are compacted on every load.
ALWAYS_REWRITE_BYTES = 128 * 1024 * 1024

MergeFunction = Callable[[DataFrame], DataFrame]


def merge_by_key(keys: Sequence[str], **aggs: Callable[[str], Column]) -> MergeFunction:
    """Build a merge function that groups by ``keys`` with per-column aggregates like ``F.sum``."""

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggs.items())
        )

    return combine


@dataclass(frozen=True)
class TableLayout:
    """A table's DDL schema and the function that merges existing and new rows.

    ``combine`` must give the same result whether applied incrementally or to all rows at once.
    """

    schema: str
    combine: MergeFunction


class MergedTable:
    """A versioned table stored at ``path`` with the given layout, created by the first load.

    All versions are retained by default. With ``keep_versions``, this instance deletes directories
    it wrote once they have been unreferenced for that many versions, which bounds disk usage in
    long-running jobs. Readers must then finish within that many loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        keep_versions: int | None = None,
    ):
        if keep_versions is not None and keep_versions < 1:
            raise ValueError("keep_versions must be at least 1")
        self._spark = spark
        self._root = Folder(spark, path)
        self._layout = layout
        self._schema = StructType.fromDDL(layout.schema)
        self._keep_versions = keep_versions
        # Maps each directory this instance wrote and may delete to the last version referencing it.
        self._last_used: dict[str, int] = {}

    def read(self) -> DataFrame:
        """Return a snapshot of the latest version, unaffected by later loads."""
        folders = self._folders(_latest_version(self._root))
        df = self._scan(folders)
        return df if len(folders) <= 1 else self._conform(self._layout.combine(df))

    def has_load(self, load_id: str) -> bool:
        """Return whether the load has already been committed."""
        marker_version = self._root.read_text(_load_marker_path(load_id))
        entry = marker_version and self._root.read_text(
            _log_entry_path(int(marker_version))
        )
        return bool(entry) and json.loads(entry)["load_id"] == load_id

    def merge(self, load_id: str, updates: DataFrame) -> bool:
        """Upsert ``updates`` into the table.

        Returns ``False``, without evaluating ``updates``, if the load was already committed.
        """
        if self.has_load(load_id):
            return False
        version = _latest_version(self._root)
        folders = self._folders(version)
        exempt = _folders_exempt_from_compaction(folders)
        existing = self._scan(
            {name: size for name, size in folders.items() if name not in exempt}
        )
        self._commit(
            version + 1, load_id, existing.unionByName(self._conform(updates)), exempt
        )
        return True

    def _folders(self, version: int) -> dict[str, int]:
        """Return a version's data directories and their sizes, oldest first."""
        if version == 0:
            return {}
        entry = json.loads(self._root.read_text(_log_entry_path(version)))
        if entry["schema"] != self._layout.schema:
            raise ValueError(f"{self._root.path} has other columns: {entry['schema']}")
        return entry["folders"]

    def _data_path(self, name: str) -> str:
        return f"{self._root.path}/data/{name}"

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )

    def _scan(self, folders: dict[str, int]) -> DataFrame:
        if not folders:
            null_columns = (lit(None).alias(name) for name in self._schema.names)
            return self._conform(self._spark.range(1).select(*null_columns).limit(0))
        return self._spark.read.schema(self._schema).parquet(
            *map(self._data_path, folders)
        )

    def _commit(
        self, version: int, load_id: str, df: DataFrame, exempt: dict[str, int]
    ) -> None:
        name = self._root.reserve("data", f"{version:012d}")
        self._conform(self._layout.combine(df)).write.parquet(self._data_path(name))
        folders = exempt | {name: self._root.size(f"data/{name}")}
        entry = {"load_id": load_id, "schema": self._layout.schema, "folders": folders}
        # The marker only points to a log entry; the entry determines whether the load committed.
        self._root.write_text(_load_marker_path(load_id), str(version))
        self._root.create_text(_log_entry_path(version), json.dumps(entry))
        if self._keep_versions is not None:
            self._last_used[name] = version
            self._remove_expired(version, folders)

    def _remove_expired(self, version: int, active_folders: dict[str, int]) -> None:
        for name, last_used in list(self._last_used.items()):
            if name in active_folders:
                self._last_used[name] = version
            elif version - last_used >= self._keep_versions:
                self._root.remove(f"data/{name}")
                del self._last_used[name]


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the data directories used only by earlier versions, for a retention job to delete."""
    root = Folder(spark, path)
    version = _latest_version(root)
    active = (
        json.loads(root.read_text(_log_entry_path(version)))["folders"]
        if version
        else {}
    )
    return [
        f"{root.path}/data/{name}"
        for name in sorted(root.entries("data"))
        if active and name not in active and int(name.split("-")[0]) <= version
    ]


def _latest_version(root: Folder) -> int:
    """Find the latest log version by exponential search, relying on versions being consecutive."""

    def is_missing(version: int) -> bool:
        return not root.exists(_log_entry_path(version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect.bisect_left(
            range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
        )
        - 1
    )


def _log_entry_path(version: int) -> str:
    return f"_log/{version:012d}.json"


def _load_marker_path(load_id: str) -> str:
    return f"_loads/load-{quote(load_id, safe='')}"


def _folders_exempt_from_compaction(folders: dict[str, int]) -> dict[str, int]:
    """Return the leading directories that are too large to compact.

    Each exceeds both ``ALWAYS_REWRITE_BYTES`` and all newer directories combined. Sizes therefore
    decrease geometrically, keeping the directory count and the rewrites per row logarithmic.
    """
    exempt = {}
    remaining_bytes = sum(folders.values())
    for name, size in folders.items():
        remaining_bytes -= size
        if size <= max(remaining_bytes, ALWAYS_REWRITE_BYTES):
            break
        exempt[name] = size
    return exempt
