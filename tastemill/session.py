"""SparkSession creation and configuration."""

from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON objects with duplicate keys are still valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Both the JVM and Python hold several off-heap copies of each Arrow batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def is_local(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def set_defaults(spark: SparkSession, defaults: dict[str, str]) -> None:
    """Apply defaults for config keys that are not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def configured(spark: SparkSession, conf: dict) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SharedSettings:
    """Reference-counted config overrides: the first concurrent caller applies them, and the last reverts them."""

    def __init__(self, conf: dict):
        self._conf = conf
        self._lock = Lock()
        self._holders = Counter()
        self._restorers: dict[SparkSession, ExitStack] = {}

    @contextmanager
    def held(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            if not self._holders[spark]:
                self._restorers.setdefault(spark, ExitStack()).enter_context(
                    configured(spark, self._conf)
                )
            self._holders[spark] += 1
        try:
            yield
        finally:
            with self._lock:
                self._holders -= Counter([spark])
                if not self._holders[spark]:
                    self._restorers.pop(spark).close()


def tune(spark: SparkSession) -> SparkSession:
    """Configure an existing session with the runtime defaults that the operators rely on."""
    set_defaults(spark, RUNTIME_DEFAULTS)
    if is_local(spark.sparkContext.master):
        set_defaults(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    return spark


def build_session(
    app_name: str = "tastemill",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            # Capturing a Python call site per expression slows query planning in iterative jobs.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Iterative jobs and micro-batches reuse more compiled stages than the default cache holds.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(conf or {}),
        }
    )
    if master:
        builder = builder.master(master)
    if master and is_local(master):
        # Avoids a TCP delay per Python task. Cluster working directories can exceed the socket path limit.
        builder = builder.config("spark.python.unix.domain.socket.enabled", "true")
        # Every sort and aggregation allocates a full memory page (64 MiB by default), regardless of input size.
        builder = builder.config(
            "spark.buffer.pageSize", (conf or {}).get("spark.buffer.pageSize", "2m")
        )
    return tune(builder.getOrCreate())
