"""Job metrics logging and persistent model run tracking."""

import json
import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tastemill.core import files

LOG = logging.getLogger("tastemill")

RUNS_SCHEMA = "run_name string, recorded_at timestamp, parameters map<string, string>, metrics map<string, double>"


def report(title: str, **figures) -> None:
    """Log metrics as one line of JSON. Handlers can also read them from the log record's ``figures`` attribute."""
    payload = json.dumps(figures, default=str, ensure_ascii=False)
    LOG.info("%s: %s", title, payload, extra={"title": title, "figures": figures})


def collect_as_dicts(small_df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in small_df.collect()]


def record_run(
    spark: SparkSession, path: str, run_name: str, parameters: dict, metrics: dict
) -> None:
    """Add a run to the registry at ``path``. Each run has its own file to avoid write conflicts."""
    run = {
        "run_name": run_name,
        "recorded_at": datetime.now(UTC).isoformat(timespec="milliseconds"),
        "parameters": {key: str(value) for key, value in parameters.items()},
        "metrics": metrics,
    }
    files.write_document(spark, f"{path}/run-{uuid.uuid4().hex}.json", run)


def scan_runs(spark: SparkSession, path: str) -> DataFrame:
    """List the recorded runs with their parameters and metrics."""
    return spark.read.json(path, schema=RUNS_SCHEMA)
