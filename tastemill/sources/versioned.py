"""Versioned Parquet tables with atomic commits.

Each commit is a directory that becomes visible once its marker file is written, so a failure leaves the
table unchanged, and retrying a completed commit is a no-op. This makes merges and micro-batches
idempotent on plain files. Nothing is overwritten or deleted. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.core import files
from tastemill.core.groups import join_lookup, first_per_group, union_all
from tastemill.sources.formats import create_empty_table

MARKER = "_committed.json"

# At this commit interval, a keyed table is compacted if its deltas are at least as large as its last full
# snapshot. This caps read amplification at about 2x and keeps compaction no more costly than the delta writes.
COMPACT_AFTER = 16


@dataclass(frozen=True)
class _Commit:
    version: int
    is_full: bool
    folder: str


class VersionedTable:
    """A table whose commits upsert rows by ``key``, or append them if no key is given."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str] = ()
    ):
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._stored_schema = StructType.fromDDL(
            f"{schema}, _version bigint, _removed boolean"
        )
        self._fields = self._stored_schema.fields[:-2]
        self.columns = [field.name for field in self._fields]

    def next_version(self) -> int:
        return max((commit.version + 1 for commit in self._steps()), default=0)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current table, or its state ``before`` a given version.

        ``matching`` is semi-joined on all its columns, which for a keyed table must be key columns.
        It is applied before commits are merged to reduce shuffling. ``where`` is also applied before
        the merge and pushed down to the scan; once true for a key, it must stay true in later versions.
        """
        commits = self._live_steps(before)
        rows = (
            self._scan(commits) if where is None else self._scan(commits).filter(where)
        )
        if matching is not None:
            rows = join_lookup(rows, matching, matching.columns, "left_semi")
        if self._key and len(commits) > 1:
            rows = first_per_group(rows, self._key, [F.desc("_version")])
        return self._visible(rows)

    def follow(self) -> DataFrame:
        """Stream the rows of all commits, with their ``_version`` and commit directory name (``_step``).

        This includes uncommitted rows from interrupted writes, so a retried commit must write the same rows.
        """
        rows = self._spark.readStream.schema(self._stored_schema).parquet(
            f"{self._path}/*"
        )
        return rows.withColumn(
            "_step", F.element_at(F.split("_metadata.file_path", "/"), -2)
        )

    def written_after(self, last_seen_commit: str | None, before: int) -> DataFrame:
        """Return the rows, with their ``_version``, that a stream reader at ``last_seen_commit`` has yet to read."""
        commit_name = last_seen_commit or "0"
        commits = [
            c
            for c in self._live_steps(before)
            if c.version >= int(commit_name.partition("-")[0])
        ]
        return self._scan(
            [c for c in commits if not c.folder.endswith(f"/{commit_name}")]
        )

    def commit(
        self, version: int, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Append or upsert ``rows``, and delete the keys in ``removed``, which must not appear in ``rows``."""
        if removed is not None:
            rows = union_all([rows, removed.withColumn("_removed", F.lit(True))])
        commits = self._live_steps(version)
        if self._key and self._is_worth_compacting(commits):
            combined = self._scan(commits).unionByName(self._stamp(rows, version))
            self.replace(
                version,
                self._visible(
                    first_per_group(combined, self._key, [F.desc("_version")])
                ),
            )
        else:
            self._write(version, "delta", rows)

    def replace(self, version: int, rows: DataFrame) -> None:
        """Replace the table with ``rows``. Readers see the previous version until the commit completes."""
        self._write(version, "full", rows)

    def superseded_folders(self) -> list[str]:
        """List directories that are safe to expire: neither readers nor a retry of the last commit need them."""
        retained = self._live_steps(self.next_version() - 1) + self._live_steps(None)
        return [commit.folder for commit in self._steps() if commit not in retained]

    def _is_worth_compacting(self, commits: list[_Commit]) -> bool:
        if not commits or len(commits) % COMPACT_AFTER:
            return False
        base_size, *delta_sizes = (
            files.size(self._spark, commit.folder) for commit in commits
        )
        return sum(delta_sizes) >= base_size

    def _steps(self) -> list[_Commit]:
        commits = []
        for marker in files.glob_paths(self._spark, f"{self._path}/*/{MARKER}"):
            commit_dir = marker.removesuffix(f"/{MARKER}")
            version, kind, _ = commit_dir.rpartition("/")[2].split("-")
            commits.append(_Commit(int(version), kind == "full", commit_dir))
        return commits

    def _live_steps(self, before: int | None) -> list[_Commit]:
        commits = [
            commit
            for commit in self._steps()
            if before is None or commit.version < before
        ]
        return commits[
            max((i for i, commit in enumerate(commits) if commit.is_full), default=0) :
        ]

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            return create_empty_table(self._spark, self._stored_schema)
        return self._spark.read.schema(self._stored_schema).parquet(
            *(c.folder for c in commits)
        )

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.filter(F.isnull("_removed")).select(self.columns)

    def _stamp(self, rows: DataFrame, version: int) -> DataFrame:
        is_tombstone = F.col("_removed") if "_removed" in rows.columns else F.lit(None)
        return rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self._fields),
            F.lit(version).cast("long").alias("_version"),
            is_tombstone.cast("boolean").alias("_removed"),
        )

    def _write(self, version: int, kind: str, rows: DataFrame) -> None:
        if version < self.next_version():
            return
        commit_dir = f"{self._path}/{version:010d}-{kind}-{uuid.uuid4().hex}"
        self._stamp(rows, version).write.parquet(commit_dir)
        files.write_document(
            self._spark, f"{commit_dir}/{MARKER}", {"version": version}
        )
