"""Output folders with atomic multi-table commits.

Spark commits each write separately, but a job outputs several tables. Every write therefore goes to
a new folder, `<table>/<version>-<id>`, and becomes visible only once a manifest in `_commits`
references it. If a job fails before then, the last committed state remains readable. Nothing is
overwritten or deleted. Each folder supports only one writer at a time.
"""

import copy
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelfit.session import run_concurrently
from reelfit.sources.folders import Folder, IncompleteOutputError


class FileFormat(NamedTuple):
    """A Spark data source and its options.

    Each table is partitioned by whichever of the `partition_by` columns it contains.
    """

    name: str
    read_options: Mapping[str, str] = {}
    write_options: Mapping[str, str] = {}
    partition_by: tuple[str, ...] = ()

    def write(self, df: DataFrame, path: str) -> None:
        """Write `df` to a new folder."""
        writer = df.write.format(self.name).options(**self.write_options)
        writer.partitionBy(
            [name for name in self.partition_by if name in df.columns]
        ).save(path)

    def read(
        self, spark: SparkSession, schema: StructType | str, *paths: str
    ) -> DataFrame:
        """Read folders created by `write` into a single DataFrame."""
        reader = (
            spark.read.format(self.name).options(**self.read_options).schema(schema)
        )
        # Spark's partition discovery supports only one root path at a time.
        path_groups = paths if self.partition_by else [list(paths)]
        return reduce(DataFrame.unionByName, map(reader.load, path_groups))


class Batch(NamedTuple):
    """An input batch identifier for idempotent writes. Numbers increase within each source."""

    source: str
    number: int = 0


PARQUET = FileFormat("parquet")


@dataclass
class _Commit:
    version: int = 0
    parts: dict[str, list[dict[str, Any]]] = field(default_factory=dict)
    schemas: dict[str, dict[str, Any]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    details: dict[str, Any] = field(default_factory=dict)


class Store:
    """A transactional table store under `folder`, on any file system that Spark supports."""

    def __init__(
        self, spark: SparkSession, folder: str, file_format: FileFormat = PARQUET
    ):
        self.spark = spark
        self._folder = Folder(spark, folder)
        self._format = file_format
        self._is_pinned = False
        latest_file = self._folder.last_match("_commits/*.json")
        self._head = (
            _Commit(**self._folder.read_json(f"_commits/{latest_file}"))
            if latest_file
            else _Commit()
        )

    def pinned(self) -> "Store":
        """Return a snapshot at the current commit, for consistent reads across tables."""
        return self._view(self._latest())

    def is_empty(self) -> bool:
        """Return whether the store has no commits."""
        return self._latest().version == 0

    def has(self, table: str, details: Mapping[str, Any] | None = None) -> bool:
        """Return whether `table` is committed and the given `details` match the commit metadata."""
        commit = self._latest()
        return (
            table in commit.parts and (details or {}).items() <= commit.details.items()
        )

    def has_applied(self, batch: Batch) -> bool:
        """Return whether `batch`, or a later batch from the same source, has been committed."""
        return self._latest().batches.get(batch.source, -1) >= batch.number

    def details(self) -> dict[str, Any]:
        """Return the metadata committed with the tables."""
        return dict(self._latest().details)

    def paths(self, table: str) -> list[str]:
        """Return the paths of the table's current parts, oldest first."""
        parts = self._latest().parts.get(table, [])
        return [f"{self._folder.path}/{part['path']}" for part in parts]

    def sizes(self, table: str) -> list[int]:
        """Return the size in bytes of each of the table's `paths`."""
        return [part["size"] for part in self._latest().parts.get(table, [])]

    def read(
        self, table: str, schema: str | None = None, parts: slice = slice(None)
    ) -> DataFrame:
        """Read the table, or a slice of its `parts`, using the committed schema by default."""
        commit = self._latest()
        if table not in commit.parts:
            raise IncompleteOutputError(
                f"{self._folder.path} holds no complete table '{table}'."
            )
        paths = (
            self._folder.verified(part["path"], part["size"])
            for part in commit.parts[table][parts]
        )
        read_schema = schema or StructType.fromJson(commit.schemas[table])
        return self._format.read(self.spark, read_schema, *paths)

    def commit(
        self,
        *,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        keep: Mapping[str, int] | None = None,
        batch: Batch | None = None,
        details: Mapping[str, Any] | None = None,
        check: Callable[["Store"], object] | None = None,
    ) -> None:
        """Atomically replace some tables, append to others and record `batch` as applied.

        `keep` sets how many of a replaced table's oldest parts to retain. `check` receives a
        snapshot of the pending state and can abort the commit by raising an exception.
        """
        replace = dict(replace or {})
        append = dict(append or {})
        keep = keep or {}
        tables = replace | append
        commit = copy.deepcopy(self._latest())
        commit.version += 1
        part_name = f"{commit.version:08d}-{uuid.uuid4().hex[:8]}"
        writes = [
            partial(self._write, df, f"{table}/{part_name}")
            for table, df in tables.items()
        ]
        for table, part in zip(
            tables, run_concurrently(self.spark, *writes), strict=True
        ):
            existing_parts = commit.parts.get(table, [])
            retained_parts = (
                existing_parts
                if table in append
                else existing_parts[: keep.get(table, 0)]
            )
            commit.parts[table] = [*retained_parts, part]
            commit.schemas[table] = tables[table].schema.jsonValue()
        if batch is not None:
            commit.batches[batch.source] = batch.number
        commit.details.update(details or {})
        if check is not None:
            check(self._view(commit))
        self._folder.write_json(_get_commit_path(commit.version), asdict(commit))

    def _view(self, commit: _Commit) -> "Store":
        snapshot = copy.copy(self)
        snapshot._head, snapshot._is_pinned = commit, True
        return snapshot

    def _write(self, df: DataFrame, relative_path: str) -> dict[str, Any]:
        self._format.write(df, f"{self._folder.path}/{relative_path}")
        return {"path": relative_path, "size": self._folder.size(relative_path)}

    def _latest(self) -> _Commit:
        """Return the latest visible commit, probing by version rather than listing commits again."""
        while not self._is_pinned and self._folder.exists(
            path := _get_commit_path(self._head.version + 1)
        ):
            self._head = _Commit(**self._folder.read_json(path))
        return self._head


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:08d}.json"
