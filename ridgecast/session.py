"""Spark session setup and helpers for storing intermediate results in a shared directory."""

import atexit
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from io import BytesIO
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from ridgecast.functions import aliased_columns
from ridgecast.sources.folders import create_file_atomically, qualify_path

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
NO_BYTE_LIMIT = str(2**31 - 1)

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Observed metrics are delivered as listener events, which are dropped if the queue is full.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "1000000",
    # Each application has a single session, so each generated class should only be compiled once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Limit Arrow batches by row count only. With a byte limit, Spark measures every column after every row.
    ARROW_BATCH_BYTES_KEY: NO_BYTE_LIMIT,
}

# In local mode a single JVM does all the work, so tune it for throughput.
_LOCAL_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
}

_PACKAGE_DIR = Path(__file__).parent
_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_shipping = threading.Lock()
_planning = threading.Lock()
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("ridgecast").config(map=_DEFAULT_SPARK_CONF)
    if master:
        builder = builder.master(master).config(
            map=_LOCAL_SPARK_CONF if _is_local(master) else {}
        )
    return builder.config(map=conf or {}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may do without one; it gets a temporary folder, which goes when the process ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and not current_dir.startswith(
        qualify_path(spark, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not _is_local(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(temp_dir := tempfile.mkdtemp(prefix="ridgecast-"))
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, regardless of where the session was started.

    Does nothing if the package was loaded from an archive, as it has then been distributed with ``--py-files``.
    """
    with _shipping:
        if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
            return
        buffer = BytesIO()
        path = f"{new_scratch_path(spark, _PACKAGE_DIR.name)}.zip"
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for module in _PACKAGE_DIR.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        create_file_atomically(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _contexts_with_package.add(spark.sparkContext)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_partitioning(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and preserve their partitioning, so that grouping by the same keys needs no shuffle.

    An adaptive plan has no output partitioning until it has run, so the query is planned with AQE disabled.
    """
    conf = rows.sparkSession.conf
    with _planning:
        original_aqe_setting = conf.get(_AQE_ENABLED_KEY)
        conf.set(_AQE_ENABLED_KEY, "false")
        try:
            rows._jdf.queryExecution().executedPlan()
        finally:
            conf.set(_AQE_ENABLED_KEY, original_aqe_setting)
    return checkpoint(rows)


def _cleanup_shuffles(rows: DataFrame) -> None:
    """Delete the shuffle files in the lineage of ``rows`` without waiting for garbage collection on the driver."""
    rdd = rows.rdd
    # Force dependency resolution, as Spark only cleans up dependencies that it has already computed.
    rdd.getNumPartitions()
    rdd.cleanShuffleDependencies(blocking=True)


def checkpoint_and_cleanup_shuffles(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and delete their shuffle files."""
    checkpointed_df = checkpoint(rows)
    _cleanup_shuffles(rows)
    return checkpointed_df


class CheckpointScope(AbstractContextManager):
    """Context manager for temporary checkpoints, which are deleted on exit."""

    def __init__(self) -> None:
        self._removals = ExitStack()

    def __exit__(self, *error: object) -> None:
        self._removals.close()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` with ``checkpoint_with_partitioning`` and delete their shuffle files."""
        spark = rows.sparkSession
        checkpointed_df = checkpoint_with_partitioning(rows)
        path = spark._jvm.org.apache.hadoop.fs.Path(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        self._removals.callback(fs.delete, path, True)
        _cleanup_shuffles(rows)
        return checkpointed_df

    def keep_only(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` with ``keep``, then delete the earlier checkpoints, which ``rows`` may depend on."""
        with self._removals.pop_all():
            return self.keep(rows)


def observe_metrics(rows: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes ``metrics`` during the first action on ``rows``, without an extra job."""
    observation = Observation()
    return rows.observe(observation, *aliased_columns(**metrics)), observation


def get_task_count(rows: DataFrame) -> int:
    """Return the number of tasks to use for stages where data size does not reflect compute cost."""
    spark = rows.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty."""
    return spark.createDataFrame([], schema).limit(0)


@contextmanager
def side_jobs(spark: SparkSession, at_once: int = 8) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(action, *args)``, which runs an independent Spark action in a background thread.

    On exit, waits for all actions, even if one fails, and then raises the first error.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(at_once) as pool:

        def submit(action: Callable, *args: object) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
