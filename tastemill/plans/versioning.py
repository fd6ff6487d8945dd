"""Version a set of tables, using content-addressed storage to deduplicate snapshots."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.core import files
from tastemill.core.parallel import map_parallel
from tastemill.operators.fingerprint import table_fingerprint
from tastemill.sources.formats import scan_parquet, sink_parquet

VERIFIED_MARKER = "_verified.json"
MANIFEST_SCHEMA = "version_no bigint, artifacts map<string, struct<n_rows: bigint, digest: string, status: string>>"


class CorruptSnapshotError(RuntimeError):
    """Raised when a snapshot does not match its recorded digest."""


class ArtifactStore:
    """Stores table snapshots by digest. Each version is a manifest, written after its snapshots."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark, self._folder = spark, base_path

    def latest_version(self) -> int:
        return len(files.glob_paths(self._spark, f"{self._folder}/manifests/*.json"))

    def status(self, tables: Mapping[str, DataFrame]) -> dict[str, dict]:
        """Return each table's row count, digest and status (new, changed or unchanged)."""
        latest_version = self.latest_version()
        previous_artifacts = self._artifacts(latest_version) if latest_version else {}
        artifacts = dict(
            zip(tables, map_parallel(self._spark, _fingerprint, tables.values()))
        )
        for name, artifact in artifacts.items():
            if name not in previous_artifacts:
                artifact["status"] = "new"
            elif artifact["digest"] == previous_artifacts[name]["digest"]:
                artifact["status"] = "unchanged"
            else:
                artifact["status"] = "changed"
        return artifacts

    def commit(self, tables: Mapping[str, DataFrame]) -> int:
        """Commit the tables as the next version, reusing existing verified snapshots."""
        artifacts = self.status(tables)

        def ensure_snapshot(name: str) -> None:
            path = self._snapshot_path(name, artifacts[name]["digest"])
            if not files.exists(self._spark, f"{path}/{VERIFIED_MARKER}"):
                _verify_digest(
                    sink_parquet(tables[name], path), name, artifacts[name]["digest"]
                )
                files.write_document(
                    self._spark, f"{path}/{VERIFIED_MARKER}", artifacts[name]
                )

        map_parallel(self._spark, ensure_snapshot, tables)
        version = self.latest_version() + 1
        manifest = {"version_no": version, "artifacts": artifacts}
        files.write_document(self._spark, self._manifest_path(version), manifest)
        return version

    def restore(self, name: str, version: int) -> DataFrame:
        """Read a table as of ``version`` and verify it against its recorded digest."""
        digest = self._artifacts(version)[name]["digest"]
        snapshot_df = scan_parquet(self._spark, self._snapshot_path(name, digest))
        _verify_digest(snapshot_df, name, digest)
        return snapshot_df

    def history(self) -> DataFrame:
        """Return the commit history, with one row per version and table."""
        manifests_df = self._spark.read.json(
            f"{self._folder}/manifests", schema=MANIFEST_SCHEMA
        )
        entries_df = manifests_df.select(
            F.explode("artifacts").alias("artifact", "entry"), "version_no"
        )
        return entries_df.select("artifact", "version_no", "entry.*")

    def _artifacts(self, version: int) -> dict[str, dict]:
        return files.read_json_file(self._spark, self._manifest_path(version))[
            "artifacts"
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self._folder}/manifests/{version:06d}.json"

    def _snapshot_path(self, name: str, digest: str) -> str:
        return f"{self._folder}/snapshots/{name}/{digest}"


def _fingerprint(rows: DataFrame) -> dict:
    return table_fingerprint(rows).first().asDict()


def _verify_digest(rows: DataFrame, name: str, expected_digest: str) -> None:
    if _fingerprint(rows)["digest"] != expected_digest:
        raise CorruptSnapshotError(
            f"the snapshot of {name} differs from its recorded digest"
        )
