"""A versioned Parquet table with one row per key and support for upserts."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spinney.functions.arrow import create_small_df
from spinney.sources.files import (
    is_write_complete,
    list_names,
    remove_own_folder,
    write_parquet,
)

# Number of versions between full snapshots, which bounds how many versions a reader must merge.
FULL_VERSION_EVERY = 16

_VERSION_PREFIX = "table_version="


class KeyedTable:
    """A merge-on-read table: each upsert writes its rows as a new version, and reads return the latest row per key.

    A version becomes visible only once fully written, so an interrupted upsert leaves the previous state
    readable. Only one writer is supported at a time. A writer deletes the versions it wrote itself once
    two newer full snapshots exist.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], schema: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self._own_versions: deque[int] = deque()

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current table state; the result is unaffected by the next `FULL_VERSION_EVERY` upserts.

        ``matching``, a DataFrame with a subset of the key columns, filters rows before the versions are merged.
        """
        rows_df, n_versions = self._unmerged()
        if matching is not None:
            rows_df = rows_df.join(matching, matching.columns, "left_semi")
        if n_versions > 1:
            version_rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY table_version DESC) AS age"
            rows_df = (
                rows_df.selectExpr("*", version_rank_expr).where("age = 1").drop("age")
            )
        return rows_df.drop("table_version")

    def keys_where(self, condition: str) -> DataFrame:
        """Return the keys of rows matching ``condition`` in any active version, avoiding the cost of a merge."""
        return self._unmerged()[0].where(condition).select(*self.keys)

    def upsert(self, updates_df: DataFrame) -> DataFrame:
        """Insert or replace the rows of ``updates_df``, which must have one row per key, and return the new version."""
        version = self._next_version()
        if version and version % FULL_VERSION_EVERY == 0:
            updates_df = (
                self.read()
                .join(updates_df, self.keys, "left_anti")
                .unionByName(updates_df)
            )
        written_df = write_parquet(updates_df, self._folder(version))
        self._own_versions.append(version)
        while (
            self._own_versions[0]
            < version - version % FULL_VERSION_EVERY - FULL_VERSION_EVERY
        ):
            remove_own_folder(self.spark, self._folder(self._own_versions.popleft()))
        return written_df

    def _unmerged(self) -> tuple[DataFrame, int]:
        """Return all rows from the latest full snapshot onward, and the number of versions read."""
        latest_version = self._next_version() - 1
        if latest_version < 0:
            return create_small_df(self.spark, [], self.schema), 0
        version_paths = [
            self._folder(version)
            for version in range(
                latest_version - latest_version % FULL_VERSION_EVERY, latest_version + 1
            )
        ]
        return self.spark.read.schema(self.schema).option(
            "basePath", self.path
        ).parquet(*version_paths), len(version_paths)

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version}"

    def _next_version(self) -> int:
        names = list_names(self.spark, self.path)
        latest_version = max(
            (
                int(name.removeprefix(_VERSION_PREFIX))
                for name in names
                if name.startswith(_VERSION_PREFIX)
            ),
            default=0,
        )
        return (
            latest_version + 1
            if is_write_complete(self.spark, self._folder(latest_version))
            else latest_version
        )
