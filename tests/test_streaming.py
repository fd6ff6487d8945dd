"""Test that streaming jobs match batch results despite out-of-order input and mid-batch crashes."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tastemill.functions.times import DAY_MS
from tastemill.queries import streams_sql as sql
from tastemill.schemas import RATINGS_SCHEMA
from tastemill.session import configured
from tastemill.sources.tables import table
from tastemill.sources.versioned import VersionedTable
from tastemill.streaming import activity, intake, modelling
from tastemill.streaming.replay import feed_and_run, split_into_batches, replay_logs
from tests.support import assert_matches_sql, assert_rows, stopping_before

ORDER_DEPENDENT_JOBS = (intake.DedupRatings, intake.EncodeIds, activity.DailyActivity)
STATIC_TABLE_BY_JOB = {
    modelling.LiveEvaluation: "recommendations",
    modelling.RefreshRecommendations: "item_factors",
}

# Each case is (job class, input logs, table whose commit is interrupted, SQL for the expected result).
CASES = [
    (intake.IngestRatings, ["new_ratings"], "quarantine", sql.STREAM_INGEST_RATINGS),
    (intake.DedupRatings, ["ratings"], "passed", sql.STREAM_DEDUP_RATINGS),
    (intake.EncodeIds, ["ratings"], "items", sql.STREAM_ENCODE_IDS),
    (
        intake.MatchReviews,
        ["review_lines", "ratings"],
        "matches",
        sql.STREAM_MATCH_REVIEWS,
    ),
    (activity.DailyActivity, ["ratings"], "days", sql.STREAM_DAILY_ACTIVITY),
    (activity.TrendingItems, ["ratings"], "trends", sql.STREAM_TRENDING_ITEMS),
    (
        activity.CurrentItemRatings,
        ["ratings", "new_ratings"],
        "items",
        sql.STREAM_CURRENT_ITEM_RATINGS,
    ),
    (activity.UserSessions, ["ratings"], "sessions", sql.STREAM_USER_SESSIONS),
    (modelling.RollingSplit, ["interactions"], "train", sql.STREAM_ROLLING_SPLIT),
    (modelling.LiveEvaluation, ["interactions"], "metrics", sql.STREAM_LIVE_EVALUATION),
    (
        modelling.RefreshRecommendations,
        ["interactions"],
        "lists",
        sql.STREAM_REFRESH_RECOMMENDATIONS,
    ),
]


@pytest.mark.parametrize(
    ("job_class", "log_names", "stopped_table", "statement"),
    CASES,
    ids=[case[0].__name__ for case in CASES],
)
def test_job_recovers_from_crash(
    spark, awkward_dir, tmp_path, job_class, log_names, stopped_table, statement
):
    def create_job():
        static_dfs = (
            [table(spark, awkward_dir, STATIC_TABLE_BY_JOB[job_class])]
            if job_class in STATIC_TABLE_BY_JOB
            else []
        )
        return job_class(spark, str(tmp_path), *static_dfs)

    def split_log(name: str):
        log = table(spark, awkward_dir, name)
        if job_class in ORDER_DEPENDENT_JOBS:
            return split_into_batches(log, 2)
        return [log.filter((F.rand(1) < 0.5) == is_first) for is_first in (True, False)]

    first_batches, second_batches = zip(*map(split_log, log_names))
    feed_and_run(create_job(), *first_batches)
    with stopping_before(f"/{stopped_table}/"), pytest.raises(StreamingQueryException):
        feed_and_run(create_job(), *second_batches)
    job = create_job()
    feed_and_run(job, *(batch.limit(0) for batch in second_batches))
    assert_matches_sql(job.result(), statement, awkward_dir)


def test_id_encoding_handles_multi_batch_backlog_in_one_run(
    spark, awkward_dir, tmp_path
):
    job = intake.EncodeIds(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    first_batch, *backlog = split_into_batches(table(spark, awkward_dir, "ratings"), 3)
    for batches in ([first_batch], backlog):
        for batch in batches:
            batch.coalesce(1).write.parquet(input_dir, mode="append")
        job.start(
            spark.readStream.schema(RATINGS_SCHEMA)
            .option("maxFilesPerTrigger", 1)
            .parquet(input_dir)
        ).awaitTermination()
    assert job.encoded.next_version() == 3
    assert_matches_sql(job.result(), sql.STREAM_ENCODE_IDS, awkward_dir)


def test_running_job_becomes_idle_after_reading_its_own_commits(spark, tmp_path):
    job = activity.CurrentItemRatings(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = job.start(
        spark.readStream.schema(RATINGS_SCHEMA).parquet(str(input_dir)),
        processingTime="0 seconds",
    )
    try:
        for row in [(1, "u", "i", 5.0, 10), (2, "u", "i", 2.0, 20)]:
            spark.createDataFrame([row], RATINGS_SCHEMA).coalesce(1).write.parquet(
                str(input_dir), mode="append"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.result(), [("i", 1, 2.0, 20)])


def test_seen_items_in_profile_overflow_are_not_recommended(
    spark, awkward_dir, tmp_path
):
    items, log = (
        table(spark, awkward_dir, name) for name in ("item_factors", "interactions")
    )
    job = modelling.RefreshRecommendations(spark, str(tmp_path), items, held_items=2)
    assert_matches_sql(
        replay_logs(job, log), sql.STREAM_REFRESH_RECOMMENDATIONS, awkward_dir
    )
    assert (
        not job.overflow.read().isEmpty()
        and job.profiles.read().filter(F.size("seen") > 2).isEmpty()
    )


def test_late_rows_are_written_to_separate_table(spark, tmp_path):
    rows = [
        (seq, "u", "i", 5.0, day * DAY_MS)
        for seq, day in enumerate([20, 13, 12, 30, 22, 23])
    ]
    job = activity.DailyActivity(spark, str(tmp_path))
    for batch in (rows[:4], rows[4:]):
        feed_and_run(job, spark.createDataFrame(batch, RATINGS_SCHEMA))
    assert_rows(job.late_rows.read(), [rows[2], rows[4]])


def count_scanned_rows(df, folder: str) -> int:
    """Execute the DataFrame and count the rows output by its Parquet scans of `folder`."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.executeCollect()
    leaves = plan.collectLeaves()
    scans = [
        leaves.apply(n)
        for n in range(leaves.size())
        if "Scan parquet" in leaves.apply(n).nodeName()
    ]
    matching_scans = [
        scan
        for scan in scans
        if folder in scan.relation().location().rootPaths().toString()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in matching_scans)


@pytest.mark.parametrize(
    "job_class",
    [
        intake.EncodeIds,
        activity.CurrentItemRatings,
        activity.UserSessions,
        modelling.RollingSplit,
        modelling.LiveEvaluation,
        modelling.RefreshRecommendations,
    ],
)
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch, job_class
):
    def make_log(start: int, stop: int):
        id_exprs = [
            "id % 50 AS user_idx",
            "id AS item_idx",
            "string(id % 50) AS user_id",
            "string(id) AS parent_asin",
        ]
        df = spark.range(start, stop, numPartitions=1)
        return df.selectExpr(
            "id AS seq", *id_exprs, "5D AS rating", "id * 10000 AS timestamp_ms"
        )

    def count_rows_read(history_size: int) -> int:
        recs = make_log(0, 50).selectExpr(
            "1L AS run_id", "user_idx", "item_idx", "1L AS rec_rank"
        )
        items = make_log(0, 50).selectExpr("item_idx", "array(1D, item_idx) AS factors")
        static_dfs = {
            modelling.LiveEvaluation: [recs],
            modelling.RefreshRecommendations: [items],
        }.get(job_class, [])
        job = job_class(spark, str(tmp_path / str(history_size)), *static_dfs)
        # A table mirror ingests each commit once, during the next batch, so load the history in a separate batch.
        feed_and_run(
            job, make_log(0, history_size).withColumn("user_idx", F.col("seq"))
        )
        feed_and_run(job, make_log(50_000, 50_100))
        row_counts = []

        def instrument(read):
            def instrumented_read(*args, **kwargs):
                row_counts.append(count_scanned_rows(read(*args, **kwargs), job.folder))
                return read(*args, **kwargs)

            return instrumented_read

        with monkeypatch.context() as patch:
            for name in ("read", "written_after"):
                patch.setattr(
                    VersionedTable, name, instrument(getattr(VersionedTable, name))
                )
            progress = feed_and_run(job, make_log(50_100, 50_200)).recentProgress
        return sum(row_counts) + sum(batch["numInputRows"] for batch in progress)

    with configured(spark, {"parquet.page.row.count.limit": 100}):
        assert 100 <= count_rows_read(2_000) == count_rows_read(20_000) < 2_000
