"""Versioned Parquet tables that support overwrite, append and upsert using immutable files.

Each write goes to a new numbered directory and is committed once Spark adds the ``_SUCCESS`` marker,
so an interrupted job never leaves a partial table. Writing an existing version is a no-op, which makes
job and micro-batch replays idempotent. Concurrent writers are not supported.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.sources import folders

# A DataFrame, or a factory that is only called if the write is needed.
Rows = DataFrame | Callable[[], DataFrame]

_VERSION = "_version"
_VERSION_DIGITS = 18
_FOLDER_NAME = re.compile(r"commit=(\d+)-(full|delta|since(\d+))-[0-9a-f]+")


class _Commit(NamedTuple):
    """A commit directory that supersedes the previous ``reach`` versions: none for a delta, all for a snapshot."""

    version: int
    reach: float
    folder: str


class Table:
    """A merge-on-read table consisting of the latest full snapshot and subsequent deltas.

    Without ``keys``, deltas are appended. With ``keys``, they are upserted: the row with the highest
    ``precedence`` values is kept for each key, with ties resolved in favor of the latest write.

    Every ``min_deltas`` deltas are compacted into one, recursively, so the number of directories scanned per read
    grows logarithmically with the number of writes. Upsert deltas whose total size reaches that of the base are
    compacted into a new snapshot instead. Superseded directories are no longer read and may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: StructType | str | None = None,
        precedence: Sequence[str] = (),
        min_deltas: int = 10,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.precedence = list(precedence)
        self.min_deltas = min_deltas
        self._finished: set[_Commit] = set()

    def latest_version(self) -> int | None:
        return next(
            (
                commit.version
                for commit in reversed(self._listed())
                if self._is_finished(commit)
            ),
            None,
        )

    def next_version(self) -> int:
        return (self.latest_version() or 0) + 1

    def has(self, version: int) -> bool:
        return self._first_commit_of(version) is not None

    def replace(self, rows: Rows, version: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage."""
        return self._write_once(rows, version, "full")

    def add(self, rows: Rows, version: int | None = None) -> DataFrame:
        """Append or upsert ``rows`` and return them as read back from storage."""
        written_df = self._write_once(rows, version, "delta")
        while self._merge_last_deltas():
            pass
        return written_df

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        commits = self._live_commits(before)
        if len(commits) < 2 or not self.keys:
            return self._scan(commits).drop(_VERSION)
        # Spark broadcasts small deltas, which avoids shuffling the base.
        base = self._scan(commits[:1])
        deltas = self._scan(commits[1:])
        candidates = (
            deltas.unionByName(base.join(deltas, self.keys, "left_semi"))
            if self.precedence
            else deltas
        )
        return self.newest(candidates).unionByName(
            base.join(deltas, self.keys, "left_anti").drop(_VERSION)
        )

    def written_in(self, version: int) -> DataFrame:
        """Return the rows written in the given version."""
        commit = self._first_commit_of(version)
        return self._scan([commit] if commit else []).drop(_VERSION)

    def history(self) -> DataFrame:
        """Return current and superseded rows. Filter by key before :meth:`newest` to reduce the shuffle."""
        return self._scan(self._live_commits())

    def newest(self, history: DataFrame) -> DataFrame:
        """Deduplicate :meth:`history` rows by key, keeping the highest precedence, then the latest version."""
        window = Window.partitionBy(*self.keys).orderBy(
            *map(F.desc, [*self.precedence, _VERSION])
        )
        return (
            history.withColumn("_age", F.row_number().over(window))
            .filter("_age = 1")
            .drop("_age", _VERSION)
        )

    def _listed(self) -> list[_Commit]:
        """List all commits, including incomplete ones, in one directory listing. Completion is checked lazily."""
        commits = []
        for match in filter(
            None, map(_FOLDER_NAME.fullmatch, folders.list_names(self.spark, self.path))
        ):
            n_superseded = (
                math.inf
                if match[2] == "full"
                else int(match[1]) - int(match[3] or match[1])
            )
            commits.append(
                _Commit(int(match[1]), n_superseded, f"{self.path}/{match[0]}")
            )
        return sorted(commits)

    def _is_finished(self, commit: _Commit) -> bool:
        if commit not in self._finished and folders.exists(
            self.spark, f"{commit.folder}/_SUCCESS"
        ):
            self._finished.add(commit)
        return commit in self._finished

    def _first_commit_of(self, version: int) -> _Commit | None:
        return next(
            (
                commit
                for commit in self._listed()
                if commit.version == version and self._is_finished(commit)
            ),
            None,
        )

    def _live_commits(self, before: int | None = None) -> list[_Commit]:
        live_commits = []
        upper_bound = math.inf if before is None else before
        for commit in reversed(self._listed()):
            if commit.version < upper_bound and self._is_finished(commit):
                live_commits.append(commit)
                upper_bound = commit.version - commit.reach
        return live_commits[::-1]

    def _merge_last_deltas(self) -> bool:
        """Compact the last ``min_deltas`` deltas if the oldest spans no more versions than the newest."""
        base, *deltas = self._live_commits()
        recent = deltas[-max(self.min_deltas, 2) :]
        if len(recent) < max(self.min_deltas, 2) or recent[0].reach > recent[-1].reach:
            return False
        if self.keys and sum(map(self._size, deltas)) >= self._size(base):
            self._write(self.read(), recent[-1].version, "full")
        else:
            df = (
                self.newest(self._scan(recent))
                if self.keys
                else self._scan(recent).drop(_VERSION).hint("rebalance")
            )
            self._write(
                df, recent[-1].version, f"since{recent[0].version - recent[0].reach}"
            )
        return True

    def _size(self, commit: _Commit) -> int:
        return folders.size_in_bytes(self.spark, commit.folder)

    def _write_once(
        self, rows: Rows, version: int | None, commit_type: str
    ) -> DataFrame:
        if version is None:
            version = self.next_version()
        elif self.has(version):
            return self.written_in(version)
        return self._write(
            rows if isinstance(rows, DataFrame) else rows(), version, commit_type
        )

    def _write(self, df: DataFrame, version: int, commit_type: str) -> DataFrame:
        commit = _Commit(
            version,
            0,
            f"{self.path}/commit={version:0{_VERSION_DIGITS}d}-{commit_type}-{uuid.uuid4().hex[:8]}",
        )
        folders.write_parquet(df, commit.folder)
        self.schema = self.schema or df.schema
        return self._scan([commit]).drop(_VERSION)

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            if self.schema is None:
                raise FileNotFoundError(f"No table has been written to {self.path}")
            return (
                self.spark.createDataFrame([], self.schema)
                .withColumn(_VERSION, F.lit(0))
                .limit(0)
            )
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        df = reader.option("basePath", self.path).parquet(
            *(commit.folder for commit in commits)
        )
        return df.withColumn(
            _VERSION, F.substring("commit", 1, _VERSION_DIGITS).cast("bigint")
        ).drop("commit")


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the rows as read back from storage."""
    return Table(df.sparkSession, path).replace(df)
