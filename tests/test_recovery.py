"""Test that batch jobs keep tables consistent across crashes, reruns and input changes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tastemill.models.factors import FactorModel
from tastemill.plans.deliveries import CurrentRatings, InteractionStore, MonthlyLog
from tastemill.plans.versioning import ArtifactStore
from tastemill.queries import datasets
from tastemill.schemas import RATINGS_SCHEMA
from tastemill.sources import releases, versioned
from tastemill.sources.tables import table
from tests.support import SimulatedCrash, assert_rows, data_dir, stopping_before

JANUARY = 1_609_459_200_000
FEBRUARY = 1_612_137_600_000


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(
        [(1, "m", "x", 1.0, JANUARY), (2, "n", "x", 2.0, FEBRUARY)], RATINGS_SCHEMA
    )


@pytest.fixture(scope="module")
def delivery(spark):
    rows = [
        (3, "a", "y", 3.0, FEBRUARY),
        (4, "m", "x", 4.0, FEBRUARY),
        (5, "n", "x", 5.0, None),
    ]
    return spark.createDataFrame(rows + rows[:1], RATINGS_SCHEMA)


def test_rerun_completes_interrupted_merge(spark, tmp_path, log, delivery):
    store = InteractionStore(spark, str(tmp_path))
    store.merge(log)
    with stopping_before("/interactions/"), pytest.raises(SimulatedCrash):
        store.merge(delivery)
    assert store.table.read().count() == 2
    for _ in range(2):
        store.merge(delivery)
        assert_rows(
            store.table.read().select("seq", "user_idx", "item_idx"),
            [(1, 0, 0), (2, 1, 0), (3, 2, 1)],
        )


def test_interrupted_upsert_preserves_previous_version(spark, tmp_path, log, delivery):
    current_ratings = CurrentRatings(spark, str(tmp_path))
    current_ratings.upsert(log)
    with stopping_before(versioned.MARKER), pytest.raises(SimulatedCrash):
        current_ratings.upsert(delivery)
    assert_rows(current_ratings.table.read(), log)
    for _ in range(2):
        current_ratings.upsert(delivery)
        assert_rows(current_ratings.table.read().select("seq"), [(2,), (3,), (4,)])


def test_interrupted_save_preserves_previous_model(spark, tmp_path):
    model = FactorModel.load(spark, data_dir("sf0.001"))
    model_dir = str(tmp_path)
    model.leading(3).save(model_dir)
    with stopping_before(releases.RELEASE_MARKER), pytest.raises(SimulatedCrash):
        model.leading(5).save(model_dir)
    assert FactorModel.load(spark, model_dir).shape()["n_factors"] == 3
    model.leading(4).save(model_dir)
    assert FactorModel.load(spark, model_dir).shape()["n_factors"] == 4


def test_backfill_does_not_rewrite_existing_files(spark, tmp_path, log, delivery):
    def list_file_mtimes() -> set[tuple[Path, int]]:
        return {
            (path, path.stat().st_mtime_ns) for path in tmp_path.glob("log/*/*.parquet")
        }

    monthly_log = MonthlyLog(spark, str(tmp_path / "log"))
    monthly_log.add(log)
    before = list_file_mtimes()
    monthly_log.add(delivery)
    after = list_file_mtimes()
    assert before < after
    assert {path.parent.name for path, _ in after - before} == {
        "rating_month=2021-02",
        "rating_month=unknown",
    }
    assert monthly_log.add(delivery).isEmpty() and list_file_mtimes() == after


def test_keyed_table_supports_compaction_deletes_and_time_travel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 2)
    keyed_table = versioned.VersionedTable(
        spark, str(tmp_path), "id bigint, step bigint", key=["id"]
    )
    for version in range(4):
        updates = spark.range(version, version + 2).withColumn("step", F.lit(version))
        keyed_table.commit(
            version, updates, removed=spark.range(1) if version == 1 else None
        )
    keyed_table.commit(3, spark.range(9).withColumn("step", F.lit(99)))
    assert_rows(keyed_table.read(), [(1, 1), (2, 2), (3, 3), (4, 3)])
    assert_rows(keyed_table.read(before=2), [(1, 1), (2, 1)])
    assert [
        int(Path(folder).name.split("-")[0])
        for folder in keyed_table.superseded_folders()
    ] == [0, 1]


def test_small_updates_do_not_rewrite_large_keyed_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 2)
    keyed_table = versioned.VersionedTable(
        spark, str(tmp_path), "id bigint, step bigint", key=["id"]
    )
    for version, n_rows in enumerate([10_000, 1, 1, 20_000, 1]):
        keyed_table.commit(
            version,
            spark.range(0, n_rows, numPartitions=1).withColumn("step", F.lit(version)),
        )
    assert [int(folder.name.split("-")[0]) for folder in tmp_path.glob("*-full-*")] == [
        4
    ]
    assert_rows(keyed_table.read().groupBy("step").count(), [(3, 19_999), (4, 1)])


def test_only_changed_tables_get_a_new_version(spark):
    history = datasets.version_tracked_tables(spark, data_dir("sf0.001"))
    expected = [(name, 1, "new") for name in datasets.TRACKED_TABLES]
    expected += [
        (name, 2, "changed" if name == "ratings" else "unchanged")
        for name in datasets.TRACKED_TABLES
    ]
    assert_rows(history.select("artifact", "version_no", "status"), expected)
