"""Replay stored logs through a streaming job for backfills or testing on historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tastemill.streaming.job import StreamJob


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType | str
) -> DataFrame:
    """Read a directory of Parquet files as a stream with an explicit schema."""
    return spark.readStream.schema(schema).parquet(input_dir)


def split_into_batches(log: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a log by arrival order into ``n_batches`` consecutive batches of roughly equal size."""
    order_column = "seq" if "seq" in log.columns else "line_id"
    boundaries = log.approxQuantile(
        order_column, [i / n_batches for i in range(1, n_batches)], 0.01
    ) or [0] * (n_batches - 1)
    batches, remaining = [], log
    for boundary in map(int, boundaries):
        batches.append(remaining.filter(F.col(order_column) <= boundary))
        remaining = log.filter(F.col(order_column) > boundary)
    return [*batches, remaining]


def feed_and_run(job: StreamJob, *batches: DataFrame) -> StreamingQuery:
    """Append one batch to each input directory, process all available data and return the finished query."""
    streams = []
    for i, batch in enumerate(batches):
        input_dir = f"{job.folder}/inbox-{i}"
        batch.write.parquet(input_dir, mode="append")
        streams.append(read_parquet_stream(job.spark, input_dir, batch.schema))
    query = job.start(*streams)
    query.awaitTermination()
    return query


def replay_logs(job: StreamJob, *logs: DataFrame, n_batches: int = 3) -> DataFrame:
    """Replay the logs in batches and return the job's final result.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    for batches in zip(*(split_into_batches(log, n_batches) for log in logs)):
        feed_and_run(job, *batches)
    return job.result()
