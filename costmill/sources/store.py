"""Parquet tables with atomic commits.

Spark's built-in overwrite deletes before it writes, so a failure can leave a partial table, and
a job cannot read the table it replaces. Here each write goes to a new folder and is committed
by renaming a versioned manifest into place. The manifest lists the folders that make up the table.
Files are never deleted. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from costmill.frames import add_columns, project, union_by_name
from costmill.skew import anti_join
from costmill.sources.files import Folder

MAX_ADDITIONS = 64


@dataclass(frozen=True)
class Layout:
    """Table layout: partitioned by the non-null date ``by_date`` and numeric ``bucket``, sorted by ``sort_by``.

    Rows are shuffled before writing so that large partitions are split across tasks and small ones produce
    few files. A 'range' shuffle also orders rows across files, at the cost of a sampling
    pass. Use ``shuffle=None`` for input that is already partitioned.
    """

    by_date: str | None = None
    sort_by: Sequence[str] = ()
    bucket: str | None = None
    shuffle: Literal["rebalance", "range"] | None = "rebalance"

    @property
    def levels(self) -> list[str]:
        return [self.by_date] * bool(self.by_date) + ["bucket"] * bool(self.bucket)

    @property
    def partition(self) -> str:
        """SQL expression for a row's partition name."""
        return f"concat_ws('/', {', '.join(f'string({expr})' for expr in (self.by_date, self.bucket) if expr)})"

    def arrange(self, rows: DataFrame, shuffle: bool = True) -> DataFrame:
        rows = self._with_bucket(rows)
        return (self._shuffled(rows) if shuffle else rows).sortWithinPartitions(
            *self.levels, *self.sort_by
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition without sorting, for writes where only some of the rows need a shuffle."""
        return self._shuffled(self._with_bucket(rows)).select(*rows.columns)

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return add_columns(rows, bucket=self.bucket) if self.bucket else rows

    def _shuffled(self, rows: DataFrame) -> DataFrame:
        if self.shuffle == "range":
            return rows.repartitionByRange(*self.levels, *self.sort_by)
        return rows.hint("rebalance", *self.levels) if self.shuffle else rows


@dataclass(frozen=True)
class Commit:
    """A table snapshot. ``mark`` is writer-supplied metadata identifying the input that produced it."""

    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    mark: str | dict | None = None


def distinct_dates(rows: DataFrame, date_expr: str) -> list[str]:
    """Collect the distinct months or days in ``rows`` as partition values. The date range bounds the result size."""
    dates = project(project(rows, day=date_expr).distinct(), "string(day)")
    return sorted(row[0] for row in dates.collect())


class StoredTable:
    """A versioned Parquet table under ``path``.

    Reading before the first write returns an empty DataFrame if ``schema`` is given, and fails otherwise.
    Partitions are named by their values, e.g. '2026-09-01/3'. A date alone selects all of its buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout | None = None,
        schema: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.layout = layout
        self.schema = schema

    def exists(self) -> bool:
        return not self._lacks(1)

    def latest(self) -> Commit:
        """Return the latest commit, or version 0 if there is none. Uses binary search, as versions are contiguous."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=self._lacks
        )
        return (
            Commit(**json.loads(self.folder.read(_commit_file(version))))
            if version
            else Commit()
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition names for ``rows``. The date range and bucket count bound the result size."""
        return sorted(
            row[0] for row in project(rows, self.layout.partition).distinct().collect()
        )

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes do not affect the result."""
        commit = self.latest()
        if commit.schema is None and self.schema is None:
            raise FileNotFoundError(f"nothing has been stored in {self.folder.path}")
        schema = (
            StructType.fromJson(commit.schema)
            if commit.schema
            else StructType.fromDDL(self.schema)
        )
        base_path = f"{self.folder.path}/data"
        folders = _matching_partitions(commit, partitions)
        reader = (
            self.spark.read.option("basePath", base_path)
            if folders
            else self.spark.read
        )
        return project(
            reader.schema(schema).parquet(*(f"{base_path}/{name}" for name in folders)),
            *schema.names,
        )

    def overwrite(
        self,
        rows: DataFrame,
        partitions: Iterable | None = None,
        mark: str | dict | None = None,
        shuffle: bool = True,
    ) -> None:
        """Overwrite the table, or only ``partitions``. A targeted partition with no data in ``rows`` is emptied.

        With ``shuffle=False``, each task sorts its own rows and writes one file per table partition they belong to.
        """
        commit = self.latest()
        replaced = set(_matching_partitions(commit, partitions))
        self._write(
            rows,
            commit,
            [name for name in commit.folders if name not in replaced],
            mark,
            shuffle,
        )

    def publish(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and return the new snapshot."""
        self.overwrite(rows)
        return self.read()

    def replace(
        self, keys_df: DataFrame, rows: DataFrame, mark: str | dict | None = None
    ) -> None:
        """Delete the rows matching ``keys_df`` and insert ``rows``, rewriting only the partitions of those keys."""
        partitions = None
        if self.exists():
            partitions = self.partitions_of(keys_df)
            rows = union_by_name(
                rows, anti_join(self.read(partitions), keys_df, keys_df.columns)
            )
        self.overwrite(rows, partitions, mark)

    def append(self, rows: DataFrame) -> None:
        commit = self.latest()
        self._write(rows, commit, commit.folders, None)

    def append_new(
        self, rows: DataFrame, keys: Sequence[str], partitions: Sequence | None = None
    ) -> None:
        """Append the rows whose ``keys`` are not already stored, checking only ``partitions`` if given.

        Once the checked data spans ``MAX_ADDITIONS`` write folders, it is compacted together with the new rows.
        """
        if self.exists():
            existing = self.read(partitions)
            rows = project(anti_join(rows, existing, keys), *rows.columns)
            if (
                len(
                    {
                        name.split("/")[0]
                        for name in _matching_partitions(self.latest(), partitions)
                    }
                )
                >= MAX_ADDITIONS
            ):
                return self.overwrite(union_by_name(rows, existing), partitions)
        self.append(rows)

    def superseded(self) -> list[str]:
        """List the folders not referenced by the latest commit, so that a retention policy can expire them."""
        referenced = {name.split("/")[0] for name in self.latest().folders}
        return [
            f"{self.folder.path}/data/{name}"
            for name in self.folder.names("data")
            if name not in referenced
        ]

    def _lacks(self, version: int) -> bool:
        return not self.folder.exists(_commit_file(version))

    def _write(
        self,
        rows: DataFrame,
        parent: Commit,
        retained_folders: list[str],
        mark: str | dict | None,
        shuffle: bool = True,
    ) -> None:
        version = parent.version + 1
        write_folder = f"write=v{version}-{uuid.uuid4().hex[:12]}"
        partition_cols, new_folders = self.layout.levels if self.layout else [], [
            write_folder
        ]
        output_df = self.layout.arrange(rows, shuffle) if self.layout else rows
        output_df.write.partitionBy(*partition_cols).parquet(
            f"{self.folder.path}/data/{write_folder}"
        )
        for _ in partition_cols:
            new_folders = [
                f"{prefix}/{entry}"
                for prefix in new_folders
                for entry in self.folder.names(f"data/{prefix}")
                if "=" in entry
            ]
        commit = Commit(
            version, rows.schema.jsonValue(), retained_folders + new_folders, mark
        )
        self.folder.write(
            f"data/{write_folder}/_commit", json.dumps(asdict(commit)).encode()
        )
        self.folder.make("commits")
        self.folder.move(
            f"data/{write_folder}/_commit", self.folder, _commit_file(version)
        )


def _matching_partitions(commit: Commit, partitions: Iterable | None) -> list[str]:
    if partitions is None:
        return commit.folders
    requested = set(map(str, partitions))
    values = {
        name: [segment.split("=")[1] for segment in name.split("/")[1:]]
        for name in commit.folders
    }
    return [
        name
        for name in commit.folders
        if values[name][0] in requested or "/".join(values[name]) in requested
    ]


def _commit_file(version: int) -> str:
    return f"commits/{version:010d}.json"
